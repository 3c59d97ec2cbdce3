"""langsieve: find wrong-language documents in a corpus meant to be monolingual.

Every job is a function from DataFrames to DataFrames. The caller owns the
SparkSession; paths are always arguments. Sub-packages:

- ``sources``: declared schemas, corpus and vector readers/writers, validation.
- ``functions``: column expressions (tokens, character n-grams, keyed hashes).
- ``operators``: labels, language identification, TF-IDF features, sampling,
  metrics, ensembles, model fitting/scoring and tuning.
- ``plans``: end-to-end jobs and the named queries built from them.
- ``streaming``: Structured Streaming jobs over newly crawled pages.
"""

TARGET_LANG = "tr"
FEATURE_WIDTH = 262_144

__all__ = ["TARGET_LANG", "FEATURE_WIDTH"]
