"""Stop-word lists of the three text profiles.

The base list is the 127-word English list the classifier was trained with.  It is the
same set as the first 127 words of Spark's default English ``StopWordsRemover`` list,
written out because Spark's full list (181 words) stops more and changes results.
"""

from __future__ import annotations

# Base English stop words used by the training cleanup (127 words).
BASE_STOPWORDS: tuple[str, ...] = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers",
    "herself", "it", "its", "itself", "they", "them", "their", "theirs", "themselves",
    "what", "which", "who", "whom", "this", "that", "these", "those", "am", "is", "are",
    "was", "were", "be", "been", "being", "have", "has", "had", "having", "do", "does",
    "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as", "until",
    "while", "of", "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from", "up", "down",
    "in", "out", "on", "off", "over", "under", "again", "further", "then", "once", "here",
    "there", "when", "where", "why", "how", "all", "any", "both", "each", "few", "more",
    "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so",
    "than", "too", "very", "s", "t", "can", "will", "just", "don", "should", "now",
)

# Extra words stopped in post and article word lists (post profile: base plus these).
POST_EXTRA_STOPWORDS: tuple[str, ...] = (
    "could", "couldn", "didn", "doesn", "even", "get", "like", "shouldn", "would", "wouldn",
)

# Extra word stopped in article word lists: the "[+N chars]" excerpt marker.
ARTICLE_EXTRA_STOPWORDS: tuple[str, ...] = ("chars",)

POST_STOPWORDS: tuple[str, ...] = BASE_STOPWORDS + POST_EXTRA_STOPWORDS
ARTICLE_STOPWORDS: tuple[str, ...] = POST_STOPWORDS + ARTICLE_EXTRA_STOPWORDS

# Shortest word each profile keeps.
MIN_TRAINING_WORD = 3
MIN_POST_WORD = 4
MIN_ARTICLE_WORD = 3
