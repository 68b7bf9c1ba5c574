"""Command line: run one job or step over a folder of landed tables.

    spark-submit --py-files media_pulse.zip -m media_pulse search_report_job s3://bucket/landed
    python -m media_pulse top_post_words /data/landed --show 20
    python -m media_pulse select_posts /data/landed --output /data/out/selected

Jobs that store their own outputs (report tables, staged files, models) write them under
``spark.checkpoint.dir``; ``--output`` additionally writes the returned table as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from media_pulse.plans import collection, history, imports, jobs, launch, modeling, report, staging, streams

STEPS = {
    "register_searches": collection.registered_searches,
    "search_days": collection.report_days,
    "select_posts": collection.selected_posts,
    "collect_search_posts": jobs.collect_search_posts,
    "collect_search_articles": jobs.collect_search_articles,
    "top_post_words": collection.top_post_words,
    "top_title_words": collection.top_title_words,
    "top_content_words": collection.top_content_words,
    "article_volume_daily": collection.article_volume_daily,
    "approx_daily_post_volume": collection.approx_daily_post_volume,
    "approx_top_post_words": collection.approx_top_post_words,
    "parse_staged_posts": staging.parse_staged_posts,
    "quarantine_staged_posts": staging.quarantine_staged_posts,
    "parse_staged_articles": staging.parse_staged_articles,
    "quarantine_staged_articles": staging.quarantine_staged_articles,
    "train_sentiment_job": modeling.train_sentiment_job,
    "train_sentiment_model": modeling.train_sentiment_model,
    "score_posts": modeling.score_posts,
    "score_articles": modeling.score_articles,
    "score_posts_batch_idf": modeling.score_posts_batch_idf,
    "post_sentiment_job": jobs.post_sentiment_job,
    "news_sentiment_job": jobs.news_sentiment_job,
    "collect_and_score_posts": jobs.collect_and_score_posts,
    "collect_and_score_articles": jobs.collect_and_score_articles,
    "launch_typed_searches": launch.launch_typed_searches,
    "term_history_job": history.term_history_job,
    "interest_correlation": history.interest_correlation,
    "news_reaction_job": history.news_reaction_job,
    "related_topics_job": history.related_topics_job,
    "tune_sentiment_job": modeling.tune_sentiment_job,
    "import_loose_files": imports.import_loose_files,
    "score_staged_articles": imports.score_staged_articles,
    "trends_job": jobs.trends_job,
    "archive_post_report": report.archive_post_report,
    "archive_news_report": report.archive_news_report,
    "search_report_job": report.search_report_job,
    "resume_search_report": report.resume_search_report,
    "append_report_tables": report.append_report_tables,
    "scored_daily_overview": report.scored_daily_overview,
    "stream_post_ingest": streams.stream_post_ingest,
    "upsert_post_engagement": streams.upsert_post_engagement,
    "stream_post_word_counts": streams.stream_post_word_counts,
    "stream_post_sentiment": streams.stream_post_sentiment,
    "stream_article_volume_daily": streams.stream_article_volume_daily,
    "stream_staged_post_files": streams.stream_staged_post_files,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="media_pulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("step", choices=sorted(STEPS))
    parser.add_argument("root", help="folder holding <table>.parquet for every landed table")
    parser.add_argument("--output", help="also write the returned table here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"media-pulse-{args.step}").getOrCreate()
    result = STEPS[args.step](spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
