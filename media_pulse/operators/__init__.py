"""DataFrame-in, DataFrame-out steps: search registration, selection of posts and
articles, word lists, sentiment features and scoring, aggregates, trends and sketches."""
