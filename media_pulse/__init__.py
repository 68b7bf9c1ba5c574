"""media_pulse: how posts, news and search interest react to a company or topic.

A PySpark library of DataFrame-in, DataFrame-out operators and the batch and streaming
jobs built from them.  See the README for the module map.
"""

__version__ = "0.1.0"
