"""Named queries: each takes (spark, folder of input tables) and returns a DataFrame.

The folder holds the job family's Parquet tables (corpus_docs, doc_langs,
audit_verdicts, tfidf_rows, incoming_docs, lang_samples). Jobs that write
(snapshots, exports, models, stream sinks) write under the session's shared
working folder (``spark.checkpoint.dir``) and return what they wrote, read
back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from langsieve.functions.keys import is_test, side
from langsieve.functions.text import contains_any, normalize_code, tokens
from langsieve.operators import labels, metrics, models, sampling, vocabulary
from langsieve.plans import  model_jobs, reports, snapshots
from langsieve.session import input_key, input_state, path_exists, run_dir, work_dir
from langsieve.sources import corpus_io
from langsieve.sources.schemas import CORPUS_SCHEMA
from langsieve.sources.tables import read_audits, read_corpus, read_doc_langs, read_samples, read_table, table_path, unique_docs
from langsieve.sources.vectors import checked_vectors, n_entries, read_vectors, write_quarantine
from langsieve.streaming import crawl_bursts, incoming, label_join

# -- corpus and label reports ----------------------------------------------------------------


def language_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents per current detected language and their share."""
    return reports.language_distribution(read_corpus(spark, sf_dir), read_doc_langs(spark, sf_dir))


def audit_sample_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per current language, how many documents a human has reviewed."""
    return reports.audit_sample_coverage(
        read_corpus(spark, sf_dir), read_doc_langs(spark, sf_dir), read_audits(spark, sf_dir)
    )


def foreign_share_by_host(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per host: documents, labelled documents, foreign documents and their share."""
    return reports.foreign_share_by_host(read_corpus(spark, sf_dir), read_doc_langs(spark, sf_dir)).select(
        "host", "n_docs", "n_labelled", "n_foreign", "share"
    )


def foreign_share_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per crawl month: documents, labelled documents, foreign documents and their share."""
    return reports.foreign_share_by_month(read_corpus(spark, sf_dir), read_doc_langs(spark, sf_dir)).select(
        "crawl_month", "n_docs", "n_labelled", "n_foreign", "share"
    )


def foreign_share_by_shard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per export shard: documents, labelled documents, foreign documents and their share."""
    return reports.foreign_share_by_shard(read_corpus(spark, sf_dir), read_doc_langs(spark, sf_dir)).select(
        "shard", "n_docs", "n_labelled", "n_foreign", "share"
    )


def foreign_share_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per host, the day on which its share of foreign documents changed most, and whether it did."""
    return reports.foreign_share_shifts(read_corpus(spark, sf_dir), read_doc_langs(spark, sf_dir))


def vocabulary_sketches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vocabulary shared by each pair of languages, estimated from stored summaries per host and language."""
    corpus = read_corpus(spark, sf_dir).select("doc_id", F.lower("host").alias("host"), vocabulary.token_hashes("text").alias("hashes"))
    path = run_dir(spark, "vocabulary")
    vocabulary.summarise(labels.labelled_docs(corpus, read_doc_langs(spark, sf_dir), "host", "hashes")).write.parquet(path)
    return vocabulary.language_overlap(spark.read.schema("host string, lang string, sketch binary").parquet(path))


def detector_audit_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detector's current label against human verdicts, counted."""
    return reports.detector_audit_agreement(read_doc_langs(spark, sf_dir), read_audits(spark, sf_dir))


def reviewer_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audited documents whose reviewers disagree."""
    return reports.reviewer_disagreement(read_audits(spark, sf_dir))


def detector_run_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents whose detector runs disagree over time."""
    return reports.detector_run_disagreement(read_doc_langs(spark, sf_dir))


def exact_duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents sharing their exact text with another document."""
    return reports.exact_duplicate_texts(read_corpus(spark, sf_dir))


def split_leakage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test-side documents whose exact text is also on the training side."""
    return reports.split_leakage(read_corpus(spark, sf_dir))


def top_tokens_per_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per language, the twenty tokens found in the most documents."""
    return reports.top_tokens_per_language(read_corpus(spark, sf_dir), read_doc_langs(spark, sf_dir))


def approx_distinct_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per language, documents and an estimate of distinct tokens."""
    return reports.approx_distinct_tokens(read_corpus(spark, sf_dir), read_doc_langs(spark, sf_dir))


def doc_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per language, approximate quantiles of document length in tokens."""
    return reports.doc_length_quantiles(read_corpus(spark, sf_dir), read_doc_langs(spark, sf_dir))


def hash_bucket_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hash buckets holding two or more distinct tokens."""
    return reports.hash_bucket_collisions(read_corpus(spark, sf_dir))


def corpus_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored rows and distinct documents of the corpus."""
    return reports.corpus_count(read_corpus(spark, sf_dir))


# -- sources and sinks ------------------------------------------------------------------------


def corpus_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw corpus with its declared schema, every stored row as stored."""
    return read_corpus(spark, sf_dir).select("doc_id", "split", "text")


def _labelled(spark: SparkSession, sf_dir: str, *cols: str) -> DataFrame:
    return labels.labelled_docs(read_corpus(spark, sf_dir), read_doc_langs(spark, sf_dir), *cols)


def corpus_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the labelled corpus partitioned by split; return it read back."""
    path = run_dir(spark, "snapshot")
    corpus_io.write_snapshot(_labelled(spark, sf_dir, "split", "text"), path)
    back = spark.read.schema("doc_id bigint, text string, lang string, split string").parquet(path)
    return back.select("doc_id", "split", "text", "lang")


def corpus_read_split(spark: SparkSession, sf_dir: str, split: str = "train") -> DataFrame:
    """One split of the labelled snapshot, reading only that split's files."""
    path = run_dir(spark, "snapshot")
    corpus_io.write_snapshot(_labelled(spark, sf_dir, "split", "text"), path)
    return corpus_io.read_split(spark, path, split)


def corpus_write_jsonl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the corpus as JSON Lines and read it back."""
    path = run_dir(spark, "corpus_jsonl")
    docs = unique_docs(read_corpus(spark, sf_dir), "split", "host", "crawl_ts", "text")
    corpus_io.write_jsonl(docs, path)
    schema = T.StructType([f for f in CORPUS_SCHEMA.fields if f.name in {"doc_id", "split", "host", "crawl_ts", "text"}])
    return corpus_io.read_jsonl(spark, path, schema).select("doc_id", "split", "host", "crawl_ts", "text")


def corpus_read_jsonl(spark: SparkSession, sf_dir: str, infer: bool = True) -> DataFrame:
    """Read a JSON Lines export of the labelled corpus, inferring the schema by default."""
    path = run_dir(spark, "labelled_jsonl")
    corpus_io.write_jsonl(_labelled(spark, sf_dir, "text").select("doc_id", "text", "lang"), path)
    return corpus_io.read_labelled_jsonl(spark, path, infer=infer)


def ingest_corpus_validated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the raw export: clean rows once per document, bad rows quarantined."""
    base = run_dir(spark, "ingest")
    corpus_io.ingest(spark, table_path(sf_dir, "corpus_docs"), f"{base}/clean", f"{base}/quarantine")
    schema = "doc_id bigint, host string, url string, crawl_ts timestamp, text string, split string"
    return spark.read.schema(schema).parquet(f"{base}/clean").select("doc_id", "split", "host", "url", "crawl_ts", "text")


def vectors_read_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate every vector row; quarantine the unfit ones with a reason."""
    checked = checked_vectors(read_vectors(spark, table_path(sf_dir, "tfidf_rows")))
    write_quarantine(checked, run_dir(spark, "vector_quarantine"))
    return checked.select("vec_id", n_entries(), "valid")


def preview(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    """The first rows by vec_id with stored label and entry count."""
    vecs = read_vectors(spark, table_path(sf_dir, "tfidf_rows"))
    once = vecs.where(F.col("vec_id").isNotNull()).select("vec_id", "label", n_entries()).dropDuplicates(["vec_id"])
    return once.orderBy("vec_id").limit(n)


# -- labels, features and examples ------------------------------------------------------------


def label_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages numbered from 0 by falling document count."""
    return labels.language_counts(_labelled(spark, sf_dir)).select("lang", "n_docs", "label")


def label_binarize(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Each document's language reduced to target (0) or foreign (1)."""
    labelled = _labelled(spark, sf_dir)
    tgt = target or labels.most_frequent_language(labelled)
    return labels.binarize(labelled, tgt).select("doc_id", "lang", "label")


def tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token list per document."""
    docs = unique_docs(read_corpus(spark, sf_dir), "text")
    return docs.select("doc_id", tokens("text").alias("words"))


def training_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid examples: id, binary label, weight and the vector's entry count."""
    ex = model_jobs.vector_examples(spark, sf_dir)
    return labels.class_weights(ex, models.LOGISTIC_FOREIGN_EXTRA).select("vec_id", "label", "weight", n_entries())


def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Binary label with logistic (x5) and forest (x10) foreign weights."""
    ex = model_jobs.vector_examples(spark, sf_dir)
    ex = labels.class_weights(ex, models.LOGISTIC_FOREIGN_EXTRA, "weight_lr")
    ex = labels.class_weights(ex, models.FOREST_FOREIGN_EXTRA, "weight_rf")
    return ex.select("vec_id", "label", "weight_lr", "weight_rf")


def class_filter(spark: SparkSession, sf_dir: str, value: float = 1.0) -> DataFrame:
    """Training examples of one class (default foreign)."""
    train, _ = model_jobs.sides(spark, sf_dir)
    return train.where(F.col("label") == F.lit(float(value))).select("vec_id", "label")


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Side of every valid example: 'train' or 'test' by keyed hash."""
    return model_jobs.vector_examples(spark, sf_dir).select("vec_id", side("vec_id").alias("side"))


def class_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Target and foreign training examples and their ratio."""
    train, _ = model_jobs.sides(spark, sf_dir)
    return sampling.class_counts(train)


def downsample_majority(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Target training rows kept with probability min(1, n_foreign / n_target)."""
    train, _ = model_jobs.sides(spark, sf_dir)
    return sampling.downsample_majority(train).select("vec_id", "label")


def balanced_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All foreign training rows plus the down-sampled target rows."""
    train, _ = model_jobs.sides(spark, sf_dir)
    return sampling.balanced_union(train).select("vec_id", "label")


# -- audits, metrics and ensembles over detector labels ----------------------------------------


def _audit_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return labels.audit_pairs(read_audits(spark, sf_dir), read_doc_langs(spark, sf_dir))


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Balanced accuracy (= ROC AUC of 0/1 predictions) of detector labels against audits."""
    return metrics.balanced_accuracy(_audit_pairs(spark, sf_dir))


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audited pairs counted by true and predicted class, zero-filled."""
    return metrics.confusion_counts(_audit_pairs(spark, sf_dir))


def accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of audited pairs where the detector agrees with the verdict's class."""
    return metrics.accuracy(_audit_pairs(spark, sf_dir))


# Letters of the target language's alphabet that other common languages lack,
# used as a second, rule-based opinion beside the detector.
TARGET_ONLY_LETTERS = ("ı", "ş", "ç")


def _two_opinions(spark: SparkSession, sf_dir: str) -> DataFrame:
    by_letters = F.when(contains_any("text", TARGET_ONLY_LETTERS), F.lit(0.0)).otherwise(F.lit(1.0)).alias("prediction2")
    opinions = read_corpus(spark, sf_dir).select("doc_id", by_letters)  # before the shuffle, so that no text enters it
    docs = labels.labelled_docs(opinions, read_doc_langs(spark, sf_dir), "prediction2", unlabelled=None)
    return docs.where("has_label").select("doc_id", labels.is_foreign("lang").alias("prediction1"), "prediction2")


def ensemble_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Foreign only when both opinions say foreign."""
    return model_jobs.ensemble(_two_opinions(spark, sf_dir), "all")


def ensemble_any(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Foreign when either opinion says foreign."""
    return model_jobs.ensemble(_two_opinions(spark, sf_dir), "any")


# -- models -------------------------------------------------------------------------------------


def train_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unweighted default logistic regression: test-side scores."""
    return model_jobs.train_and_score(spark, sf_dir, "logistic")


def train_logistic_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class-weighted logistic regression with the saved settings: test-side scores."""
    return model_jobs.train_and_score(spark, sf_dir, "logistic_weighted")


def train_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unweighted default random forest: test-side scores."""
    return model_jobs.train_and_score(spark, sf_dir, "forest")


def train_forest_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class-weighted random forest with the saved settings: test-side scores."""
    return model_jobs.train_and_score(spark, sf_dir, "forest_weighted")


def train_mlp(spark: SparkSession, sf_dir: str, max_iter: int = models.MLP_SETTINGS["maxIter"]) -> DataFrame:
    """Feed-forward network (width, 4, 2): test-side scores."""
    return model_jobs.train_and_score(spark, sf_dir, "mlp", mlp_iterations=max_iter)


def train_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two clusters over all training vectors; each training row's cluster."""
    return model_jobs.train_clusters(spark, sf_dir, "kmeans")


def train_kmeans_balanced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two clusters over class-balanced training rows; each balanced row's cluster."""
    return model_jobs.train_clusters(spark, sf_dir, "kmeans_balanced")


def train_kmeans_cosine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two clusters by cosine distance; test rows with their cluster."""
    train, test = model_jobs.sides(spark, sf_dir)
    model = model_jobs.fit_and_save(spark, sf_dir, "kmeans_cosine", train)
    return model.transform(model_jobs.non_zero(test)).select("vec_id", "label", F.col("cluster").cast("int"))


def _test_side(spark: SparkSession, sf_dir: str) -> DataFrame:
    return model_jobs.sides(spark, sf_dir)[1]


def score_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Saved weighted logistic model on the test side: margin, p_foreign, prediction."""
    model = model_jobs.saved_model(spark, sf_dir, "logistic_weighted")
    return model_jobs.predictions(model, _test_side(spark, sf_dir)).select(
        "vec_id", F.col("raw_foreign").alias("margin"), "p_foreign", "prediction"
    )


def score_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Saved weighted forest on the test side: class-1 votes, p_foreign, prediction."""
    model = model_jobs.saved_model(spark, sf_dir, "forest_weighted")
    return model_jobs.predictions(model, _test_side(spark, sf_dir)).select(
        "vec_id", F.col("raw_foreign").alias("votes_foreign"), "p_foreign", "prediction"
    )


def score_mlp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Saved network on the test side: p_foreign and prediction."""
    model = model_jobs.saved_model(spark, sf_dir, "mlp")
    return model_jobs.predictions(model, _test_side(spark, sf_dir)).select("vec_id", "p_foreign", "prediction")


def assign_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test vectors assigned by the all-rows and the balanced k-means models."""
    test = _test_side(spark, sf_dir)
    parts = []
    for name, kind in (("all", "kmeans"), ("balanced", "kmeans_balanced")):
        model = model_jobs.saved_model(spark, sf_dir, kind)
        parts.append(model.transform(test).select(F.lit(name).alias("model"), "vec_id", F.col("cluster").cast("int")))
    return parts[0].unionByName(parts[1])


def score_side_by_side(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weighted logistic (1) and weighted forest (2) scores on one row per test vector."""
    first = model_jobs.saved_model(spark, sf_dir, "logistic_weighted")
    second = model_jobs.saved_model(spark, sf_dir, "forest_weighted")
    return model_jobs.side_by_side([first, second], _test_side(spark, sf_dir))


def cluster_contingency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test rows counted by true label and raw cluster id of the all-rows model."""
    model = model_jobs.saved_model(spark, sf_dir, "kmeans")
    return metrics.cluster_counts(model.transform(_test_side(spark, sf_dir)))


def compare_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Confusion counts of logistic, forest, network and both ensembles on the same test rows."""
    fitted = [model_jobs.saved_model(spark, sf_dir, kind) for kind in ("logistic_weighted", "forest_weighted", "mlp")]
    wide = model_jobs.side_by_side(fitted, _test_side(spark, sf_dir))
    long = wide.select(
        "label",
        F.explode(
            F.array(
                F.struct(F.lit("logistic").alias("model"), F.col("prediction1").alias("prediction")),
                F.struct(F.lit("forest").alias("model"), F.col("prediction2").alias("prediction")),
                F.struct(F.lit("mlp").alias("model"), F.col("prediction3").alias("prediction")),
                F.struct(F.lit("ensemble_all").alias("model"), F.least("prediction1", "prediction2").alias("prediction")),
                F.struct(F.lit("ensemble_any").alias("model"), F.greatest("prediction1", "prediction2").alias("prediction")),
            )
        ).alias("m"),
    ).select(F.col("m.model").alias("model"), "label", F.col("m.prediction").alias("prediction"))
    return metrics.confusion_counts(long, by=["model"], groups=["logistic", "forest", "mlp", "ensemble_all", "ensemble_any"])


def roc_auc_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """True ROC AUC of the weighted logistic model's p_foreign on the test side."""
    model = model_jobs.saved_model(spark, sf_dir, "logistic_weighted")
    return metrics.roc_auc(model_jobs.predictions(model, _test_side(spark, sf_dir)))


def model_save(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload the weighted logistic model; compare predictions per test row."""
    train, test = model_jobs.sides(spark, sf_dir)
    model = model_jobs.fit_kind("logistic_weighted", train)
    path = run_dir(spark, "model_save")
    models.save(model, path)
    try:
        models.save(model, path)
        raise AssertionError("saving over an existing model without overwrite must fail")
    except FileExistsError:
        pass
    reloaded = models.load(path)
    a = models.score(model, test).select("vec_id", "prediction")
    b = models.score(reloaded, test).select("vec_id", F.col("prediction").alias("reloaded_prediction"))
    return a.join(b, "vec_id")


def model_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each model kind: test rows and those scored identically after a reload."""
    train, test = model_jobs.sides(spark, sf_dir)
    test = test.persist()
    rows = []
    for kind, fit_as in (("logistic", "logistic_weighted"), ("forest", "forest_weighted"), ("mlp", "mlp"), ("kmeans", "kmeans")):
        # the round trip is what is checked; the network uses the short run recorded with its saved model
        model = model_jobs.fit_kind(fit_as, train, mlp_iterations=models.MLP_SAVED_RUN_ITERATIONS)
        path = run_dir(spark, "model_load", kind)
        models.save(model, path)
        restored = models.load(path)
        out = "cluster" if kind == "kmeans" else "prediction"
        a = models.transform(model, test).select("vec_id", F.col(out).cast("double").alias("p1"))
        b = models.transform(restored, test).select("vec_id", F.col(out).cast("double").alias("p2"))
        rows.append(a.join(b, "vec_id").agg(
            F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("p1") == F.col("p2")).alias("n_equal")
        ))
    out_df = rows[0]
    for r in rows[1:]:
        out_df = out_df.unionByName(r)
    return out_df


def model_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Settings of the saved logistic, forest, network and k-means models."""
    kinds = {"logistic": "logistic_weighted", "forest": "forest_weighted", "mlp": "mlp", "kmeans": "kmeans"}
    rows = []
    for name, model in zip(kinds, model_jobs.saved_models(spark, sf_dir, list(kinds.values())), strict=True):
        rows.extend(models.settings_rows(name, model))
    return spark.createDataFrame(rows, "model string, param string, setting_value string")


# -- tuning and the saved-model workflow --------------------------------------------------------


def _grid_frame(spark: SparkSession, family: str, results: list[dict]) -> DataFrame:
    if family == "logistic":
        data = [(float(r["regParam"]), bool(r["fitIntercept"]), float(r["elasticNetParam"]), r["metric"], r["is_best"]) for r in results]
        return spark.createDataFrame(data, "reg_param double, fit_intercept boolean, elastic_net_param double, metric double, is_best boolean")
    data = [(int(r["maxBins"]), int(r["maxDepth"]), int(r["numTrees"]), float(r["subsamplingRate"]), r["metric"], r["is_best"]) for r in results]
    return spark.createDataFrame(data, "max_bins int, max_depth int, num_trees int, subsampling_rate double, metric double, is_best boolean")


def tune_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """18 weighted logistic settings scored on an inner split."""
    return _grid_frame(spark, "logistic", model_jobs.tune(spark, sf_dir, "logistic"))


def tune_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """24 weighted forest settings scored on an inner split."""
    return _grid_frame(spark, "forest", model_jobs.tune(spark, sf_dir, "forest"))


def best_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each family's winner refitted on all training rows, with its held-out score."""
    _, test = model_jobs.sides(spark, sf_dir)
    rows = []
    for family in ("logistic", "forest"):
        results = model_jobs.tune(spark, sf_dir, family)
        best, model = model_jobs.refit_best(spark, sf_dir, family, results)
        test_metric = metrics.balanced_accuracy_value(models.score(model, test))
        rows.append((family, model_jobs.settings_json(family, best), best["metric"], test_metric))
    return spark.createDataFrame(rows, "family string, settings string, validation_metric double, test_metric double")


def train_logistic_tuned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune weighted logistic regression, refit and save the winner; report its settings."""
    results = model_jobs.tune(spark, sf_dir, "logistic")
    best, _ = model_jobs.refit_best(spark, sf_dir, "logistic", results)
    data = [(float(best["regParam"]), bool(best["fitIntercept"]), float(best["elasticNetParam"]), best["metric"])]
    return spark.createDataFrame(data, "reg_param double, fit_intercept boolean, elastic_net_param double, validation_score double")


def train_forest_tuned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune weighted random forests, refit and save the winner; report its settings."""
    results = model_jobs.tune(spark, sf_dir, "forest")
    best, _ = model_jobs.refit_best(spark, sf_dir, "forest", results)
    data = [(int(best["maxBins"]), int(best["maxDepth"]), int(best["numTrees"]), float(best["subsamplingRate"]), best["metric"])]
    return spark.createDataFrame(data, "max_bins int, max_depth int, num_trees int, subsampling_rate double, validation_score double")


def evaluate_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the tuned logistic model, score the test side, report AUC and counts."""
    model = model_jobs.tuned_model(spark, sf_dir, "logistic")
    model_jobs.report_settings(model, ["regParam", "fitIntercept", "elasticNetParam"])
    return metrics.metric_rows(models.score(model, _test_side(spark, sf_dir)))


def evaluate_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the tuned forest, score the test side, report AUC and counts."""
    model = model_jobs.tuned_model(spark, sf_dir, "forest")
    model_jobs.report_settings(model, ["numTrees", "maxDepth", "maxBins", "subsamplingRate"])
    return metrics.metric_rows(models.score(model, _test_side(spark, sf_dir)))


def evaluate_lr_rf_ensemble(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tuned logistic, tuned forest and their AND ensemble: confusion counts."""
    lr = model_jobs.tuned_model(spark, sf_dir, "logistic")
    rf = model_jobs.tuned_model(spark, sf_dir, "forest")
    pair = model_jobs.side_by_side([lr, rf], _test_side(spark, sf_dir))
    long = pair.select(
        "label",
        F.explode(
            F.array(
                F.struct(F.lit("lr").alias("model"), F.col("prediction1").alias("prediction")),
                F.struct(F.lit("rf").alias("model"), F.col("prediction2").alias("prediction")),
                F.struct(F.lit("ensemble").alias("model"), F.least("prediction1", "prediction2").alias("prediction")),
            )
        ).alias("m"),
    ).select(F.col("m.model").alias("model"), "label", F.col("m.prediction").alias("prediction"))
    return metrics.confusion_counts(long, by=["model"], groups=["lr", "rf", "ensemble"])


def train_mlp_saved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the network; test-side scores."""
    return model_jobs.train_and_score(spark, sf_dir, "mlp")


def evaluate_mlp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the saved network and report its test-side confusion counts."""
    model = model_jobs.saved_model(spark, sf_dir, "mlp")
    model_jobs.report_settings(model, ["blockSize", "maxIter"])
    return metrics.confusion_counts(models.score(model, _test_side(spark, sf_dir)))


def train_kmeans_pair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the all-rows and balanced k-means models; fitted rows per cluster."""
    train, _ = model_jobs.sides(spark, sf_dir)
    balanced = sampling.balanced_union(train)
    parts = []
    for name, kind, rows in (("all", "kmeans", train), ("balanced", "kmeans_balanced", balanced)):
        model = model_jobs.fit_and_save(spark, sf_dir, kind, train)
        counts = model.transform(rows).agg(*[F.count_if(F.col("cluster") == c).alias(f"n{c}") for c in (0, 1)])
        parts.append(counts.select(F.lit(name).alias("model"), F.expr("stack(2, 0, n0, 1, n1) AS (cluster, n)")))
    return parts[0].unionByName(parts[1])


def evaluate_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both saved k-means models on the test side: label by raw cluster id."""
    test = _test_side(spark, sf_dir)
    parts = []
    for name, kind in (("all", "kmeans"), ("balanced", "kmeans_balanced")):
        model = model_jobs.saved_model(spark, sf_dir, kind)
        parts.append(model.transform(test).withColumn("model", F.lit(name)))
    return metrics.cluster_counts(parts[0].unionByName(parts[1]), by=["model"], groups=["all", "balanced"])


# -- language identification ---------------------------------------------------------------------


# -- flagging, cleaning and label maintenance ----------------------------------------------------


def flag_model_path(spark: SparkSession, sf_dir: str) -> str:
    return model_jobs.model_path(spark, sf_dir, "flag_foreign", ("corpus_docs", "doc_langs"))


FIRST_SNAPSHOT = dt.datetime(2022, 3, 1, tzinfo=dt.timezone.utc)
SECOND_SNAPSHOT = dt.datetime(2022, 5, 1, tzinfo=dt.timezone.utc)


def snapshot_diff(spark: SparkSession, sf_dir: str, t1: dt.datetime = FIRST_SNAPSHOT, t2: dt.datetime = SECOND_SNAPSHOT) -> DataFrame:
    """Documents added to, removed from or changed in the clean corpus between two dates."""
    tables = read_corpus(spark, sf_dir), read_table(spark, sf_dir, "incoming_docs"), read_doc_langs(spark, sf_dir)
    paths = [run_dir(spark, "snapshots") for _ in range(2)]
    for path, at in zip(paths, (t1, t2), strict=True):
        snapshots.save(snapshots.clean_corpus_at(*tables, at), path)
    return snapshots.diff(spark, *paths)


LABEL_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("detected_at", T.TimestampType()),
        T.StructField("label_row_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("detector", T.StringType()),
    ]
)


def labels_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every crawled page, the detector label that was in force when it was crawled."""
    return labels.labels_as_of(read_table(spark, sf_dir, "incoming_docs"), read_doc_langs(spark, sf_dir))


# -- trust in labels ------------------------------------------------------------------------------


def threshold_tradeoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Foreign rows caught and target rows lost at each score threshold of the weighted logistic model."""
    model = model_jobs.saved_model(spark, sf_dir, "logistic_weighted")
    return metrics.threshold_tradeoff(model_jobs.predictions(model, _test_side(spark, sf_dir)))


def train_language_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save one model over all languages; name the language of every test row."""
    train, test = (part.withColumn("label", F.col("raw_label")) for part in model_jobs.sides(spark, sf_dir))
    model = model_jobs.fit_languages(train)
    models.save(model, model_jobs.model_path(spark, sf_dir, "languages"), overwrite=True)
    scored = model_jobs.score_languages(model, test)
    metrics.precision_recall(scored).orderBy("label").show()
    return scored


def learning_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of each classifier by the share of training rows it is fitted on."""
    return model_jobs.learning_curve(*model_jobs.sides(spark, sf_dir))


# -- streams -------------------------------------------------------------------------------------


def _incoming_path(folder: str) -> str:
    """The incoming table as a stream source, whether it is one file or a folder of parts."""
    return table_path(folder, "incoming_docs") + "*"


def _stream_dirs(spark: SparkSession, sf_dir: str, name: str) -> tuple[str, str]:
    """Sink and checkpoint of a job over one input, the same on every call, so a rerun resumes."""
    base = work_dir(spark, "streams", input_key(sf_dir), name)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_dedup_incoming(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First delivery of every incoming message, through a checkpointed stream."""
    sink, ckpt = _stream_dirs(spark, sf_dir, "dedup")
    return incoming.dedup_incoming(spark, _incoming_path(sf_dir), sink, ckpt)


def detect_incoming_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each incoming message, once per message."""
    sink, ckpt = _stream_dirs(spark, sf_dir, "detect")
    return incoming.detect_incoming(spark, _incoming_path(sf_dir), read_samples(spark, sf_dir), sink, ckpt)


def stream_foreign_rate_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly per-host counts of arriving and foreign pages; late messages reported."""
    sink, ckpt = _stream_dirs(spark, sf_dir, "windows")
    return incoming.foreign_rate_windows(
        spark, _incoming_path(sf_dir), read_samples(spark, sf_dir), sink, sink + "_late", ckpt
    )


def stream_upsert_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Corpus merged with re-crawled and new pages; newest version per document."""
    table, ckpt = _stream_dirs(spark, sf_dir, "upsert")
    incoming.seed_corpus_table(read_corpus(spark, sf_dir), table)
    return incoming.upsert_corpus(spark, _incoming_path(sf_dir), table, ckpt)


def crawl_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bursts of crawling per host, with their pages and foreign pages."""
    sink, ckpt = _stream_dirs(spark, sf_dir, "bursts")
    return crawl_bursts.crawl_bursts(spark, _incoming_path(sf_dir), read_samples(spark, sf_dir), sink, sink + "_clock", ckpt)


def stream_label_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each crawled page with the first detector label its document got in the 30 days after."""
    folder = work_dir(spark, "streams", input_key(sf_dir), "label-join")
    return label_join.join_labels(spark, _incoming_path(sf_dir), table_path(sf_dir, "doc_langs") + "*", folder)
