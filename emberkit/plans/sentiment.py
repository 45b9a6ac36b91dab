"""Sentiment jobs over ``posts``: word features, document vectors, and classifiers on either."""

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    lit,
    sequence,
    size,
    when,
    zeroifnull,
)

from emberkit.functions.text import has_token, tokens
from emberkit.functions.vectors import constant_vector, l2_normalize
from emberkit.operators.learning.bayes import (
    BernoulliBayes,
    bayes_predictions,
    fit_bernoulli,
    fit_gaussian,
)
from emberkit.operators.learning.evaluation import compare_classifiers, confusion_matrix
from emberkit.operators.learning.logistic import LogisticModel, fit_logistic
from emberkit.operators.text.embedding import (
    Training,
    learn_document_vectors,
    mean_vectors,
)
from emberkit.operators.text.features import (
    select_discriminative_words,
    encode_words,
    index_words,
    remove_stop_words,
)
from emberkit.operators.text.frozen import infer_document_vectors
from emberkit.operators.text.lexicon import (
    classify_tokens,
    sentiment_counts,
    sentiment_lexicon,
    get_word_list,
)
from emberkit.operators.text.stages import Tokeniser, WordSelector, text_pipeline
from emberkit.operators.text.tuning import (
    Trial,
    select_best_trials,
    cross_validate,
    with_folds,
)
from emberkit.runtime import (
    MaterializedTable,
    materialize,
    create_local_df,
    run_concurrently,
)
from emberkit.sources.outputs import Output
from emberkit.sources.tables import WORD_VECTOR_DIM, read_valid_word_vectors, read_table

LABELS = ("pos", "neg")
JOINT_TRAINING = Training(size=100, window=10, epochs=5, min_count=1)
MIN_SHARES = (0.005, 0.01, 0.02)
FOLDS = 3

_METRIC_COLUMNS = ["tp", "fn", "fp", "tn", "accuracy"]


def tokenise_posts(posts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(post_id, *extra_cols, words)`` for deduplicated posts with at least one token."""
    deduplicated = (
        posts.filter(has_token("body"))
        .select("post_id", *extra_cols, "body")
        .distinct()
    )
    return deduplicated.select("post_id", *extra_cols, tokens("body").alias("words"))


def get_labelled_documents(posts: DataFrame) -> DataFrame:
    """Return ``(post_id, split, label, words)`` for the labelled train and test posts."""
    labelled = posts.filter(
        col("split").isin("train", "test") & col("label").isin(*LABELS)
    )
    return tokenise_posts(labelled, "split", "label")


def _get_examples(documents: DataFrame, split: str) -> DataFrame:
    """Return the documents in ``split``, with labels encoded as 1 for pos and 0 for neg."""
    is_pos = (col("label") == "pos").cast("int")
    return documents.filter(col("split") == split).withColumn("label", is_pos)


def _select_feature_words(documents: DataFrame, word_lists: DataFrame) -> DataFrame:
    train = documents.filter(col("split") == "train")
    return select_discriminative_words(train, get_word_list(word_lists, "stop"))


def build_word_features(
    posts: DataFrame, word_lists: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return labelled documents encoded as ``indices``, the indexed vocabulary, and its size."""
    documents = materialize(get_labelled_documents(posts))
    vocabulary = index_words(_select_feature_words(documents, word_lists))
    return encode_words(documents, vocabulary), vocabulary, vocabulary.count()


def _with_binary_values(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("values", array_repeat(lit(1.0), size("indices")))


def _fit_and_evaluate(
    documents: DataFrame, width: int, fit_bayes: Callable, output: Output
) -> DataFrame:
    """Fit and save naive Bayes and logistic models, then evaluate the reloaded models."""
    spark = output.spark
    fitters = {"bayes": fit_bayes, "logistic": fit_logistic}

    def fit_predict(name: str) -> Column | None:
        model = fitters[name](_get_examples(documents, "train"), width)
        path = output.path(f"models/{name}")
        if model is None:
            return None
        model.save(spark, path)
        return type(model).load(spark, path).predicts_one()

    predictions = zip(
        fitters,
        run_concurrently(spark, *[partial(fit_predict, name) for name in fitters]),
    )
    prediction_cols = {
        name: column for name, column in predictions if column is not None
    }
    comparison = output.table(
        "comparison",
        compare_classifiers(_get_examples(documents, "test"), prediction_cols),
    )
    output.report("comparison", comparison)
    return comparison


def run_word_models(
    posts: DataFrame, word_lists: DataFrame, output: Output
) -> DataFrame:
    """Select feature words, save the binary document vectors, and compare classifiers on them."""
    encoded, vocabulary, width = build_word_features(posts, word_lists)
    reloaded, _ = run_concurrently(
        output.spark,
        partial(output.table, "vectors", encoded),
        partial(output.table, "words", vocabulary),
    )
    return _fit_and_evaluate(
        _with_binary_values(reloaded), width, fit_bernoulli, output
    ).select(
        "model",
        lit(width).cast("bigint").alias("features"),
        col("cases").alias("test_documents"),
        *_METRIC_COLUMNS,
    )


def run_saved_word_models(
    posts: DataFrame, artifacts: Output, output: Output
) -> DataFrame:
    """Write scores for ``(post_id, body)`` rows using the models saved by ``run_word_models``."""
    if not artifacts.has("models/bayes") or not artifacts.has("models/logistic"):
        raise ValueError(f"{artifacts.folder} holds no fitted models")
    bayes = BernoulliBayes.load(artifacts.spark, artifacts.path("models/bayes"))
    logistic = LogisticModel.load(artifacts.spark, artifacts.path("models/logistic"))
    scores = _with_binary_values(
        encode_words(tokenise_posts(posts), artifacts.read("words"))
    ).select(
        "post_id",
        size("indices").alias("matched"),
        bayes.probability().alias("bayes_probability"),
        when(bayes.predicts_one(), "pos").otherwise("neg").alias("bayes_label"),
        logistic.probability().alias("logistic_probability"),
        when(logistic.predicts_one(), "pos").otherwise("neg").alias("logistic_label"),
    )
    return output.table("scores", scores)


def _build_tuning_report(
    spark: SparkSession, trials: Sequence[Trial], test_scores: dict[Trial, float | None]
) -> DataFrame:
    shares = [Decimal(str(trial.min_share)) for trial in trials]
    scale = max([3, *(-share.as_tuple().exponent for share in shares)])
    schema = (
        f"model string, min_share decimal({scale + 1},{scale}), fold_documents array<bigint>, "
        "fold_features array<bigint>, fold_correct array<bigint>, mean_accuracy double, "
        "chosen boolean, test_accuracy double"
    )
    rows = [
        (
            t.model,
            share,
            t.documents,
            t.features,
            t.correct,
            t.accuracy,
            t in test_scores,
            test_scores.get(t),
        )
        for t, share in zip(trials, shares)
    ]
    return create_local_df(spark, rows, schema)


def run_model_tuning(
    posts: DataFrame,
    word_lists: DataFrame,
    output: Output,
    shares: Sequence[float] = MIN_SHARES,
    folds: int = FOLDS,
) -> DataFrame:
    """Cross-validate over ``shares`` and save each model's best pipeline as ``models/<model>``.

    Each pipeline is a ``PipelineModel`` from raw text to label, fitted on all training posts and
    reloaded for evaluation. Returns no rows if a label has fewer training posts than ``folds``.
    """
    if folds < 2 or not shares or not all(0 < share <= 1 for share in shares):
        raise ValueError(
            "tuning needs two or more folds, and shares above 0 and at most 1"
        )
    spark = output.spark
    labelled = posts.filter(col("label").isin(*LABELS) & has_token("body"))
    texts = labelled.select("post_id", "split", "label", "body").distinct()
    test = _get_examples(texts, "test")
    train = MaterializedTable(
        _get_examples(texts, "train"), pos=zeroifnull(F.sum("label"))
    )
    if min(train.metrics["pos"], train.rows - train.metrics["pos"]) < folds:
        return _build_tuning_report(spark, [], {})

    stop_words = sorted(
        word for (word,) in get_word_list(word_lists, "stop").dropna().collect()
    )
    train_with_folds = with_folds(train.frame, "post_id", folds)
    documents = materialize(
        Tokeniser().transform(train_with_folds).select("words", "label", "fold")
    )
    trials = cross_validate(
        documents, folds, shares, WordSelector(stopWords=stop_words)
    )

    def refit_and_evaluate(trial: Trial) -> float | None:
        path = output.path(f"models/{trial.model}")
        text_pipeline(trial.model, trial.min_share, stop_words).fit(train.frame).save(
            path
        )
        predictions = PipelineModel.load(path).transform(test)
        is_correct = (col("predicted") == "pos") == (col("label") == 1)
        return predictions.agg(avg(is_correct.cast("int"))).first()[0]

    best = select_best_trials(trials)
    test_scores = dict(
        zip(
            best,
            run_concurrently(
                spark, *[partial(refit_and_evaluate, trial) for trial in best]
            ),
        )
    )
    table = output.table("tuning", _build_tuning_report(spark, trials, test_scores))
    output.report(
        "tuning", table.drop("fold_documents", "fold_features", "fold_correct")
    )
    return table


def _evaluate_vectors(vectors: DataFrame, width: int, output: Output) -> DataFrame:
    """Save ``(sentence_id, split, label, vec)`` and compare classifiers on the reloaded vectors."""
    reloaded = output.table(
        "vectors", vectors.withColumnRenamed("sentence_id", "post_id")
    )
    dense = reloaded.select(
        "split", "label", col("vec").cast("array<double>").alias("values")
    )
    dense = dense.withColumn("indices", sequence(lit(0), lit(width - 1)))
    return _fit_and_evaluate(dense, width, fit_gaussian, output).select(
        "model",
        (col("tp") + col("fn")).alias("test_pos"),
        (col("fp") + col("tn")).alias("test_neg"),
        *_METRIC_COLUMNS,
    )


def _get_labelled_sentences(posts: DataFrame) -> DataFrame:
    return materialize(
        get_labelled_documents(posts).withColumnRenamed("post_id", "sentence_id")
    )


def run_doc_vector_models(posts: DataFrame, output: Output) -> DataFrame:
    """Jointly train unsupervised document and word vectors, and compare classifiers.

    Document vectors are L2-normalized because their magnitude grows with document length.
    """
    documents = _get_labelled_sentences(posts)
    vectors, word_vectors = learn_document_vectors(
        documents, JOINT_TRAINING, "split", "label"
    )
    output.table("word_vectors", word_vectors)
    normalized = vectors.withColumn(
        "vec", coalesce(l2_normalize("vec").cast("array<float>"), "vec")
    )
    return _evaluate_vectors(
        normalized.dropna(subset="sentence_id"), JOINT_TRAINING.size, output
    )


def run_pretrained_models(
    posts: DataFrame, word_vectors: DataFrame, width: int, output: Output
) -> DataFrame:
    """Infer document vectors from frozen ``word_vectors`` and compare classifiers."""
    documents = _get_labelled_sentences(posts)
    vectors = infer_document_vectors(documents, word_vectors, width)
    return _evaluate_vectors(
        documents.drop("words").join(vectors, "sentence_id"), width, output
    )


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "posts"), read_table(
        spark, data_dir, "word_lists"
    )


def sentiment_word_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate Bernoulli naive Bayes and logistic regression on the test posts' word features."""
    return run_word_models(*_load_inputs(spark, data_dir), Output(spark, out_dir))


def sentiment_saved_model_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the word models, then score every post with the saved models.

    Returns no rows if a class is missing from the training posts, as no model can be fitted.
    """
    (posts, word_lists), output = _load_inputs(spark, data_dir), Output(spark, out_dir)
    artifacts = Output(spark, output.path("saved"))
    if run_word_models(posts, word_lists, artifacts).isEmpty():
        schema = (
            "post_id bigint, matched int, bayes_probability double, bayes_label string, "
            "logistic_probability double, logistic_label string"
        )
        return create_local_df(spark, [], schema)
    return run_saved_word_models(posts.select("post_id", "body"), artifacts, output)


def sentiment_model_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shares: Sequence[float] = MIN_SHARES,
    folds: int = FOLDS,
) -> DataFrame:
    """Tune each model's minimum document frequency for feature selection by cross-validation."""
    return run_model_tuning(
        *_load_inputs(spark, data_dir), Output(spark, out_dir), shares, folds
    )


def sentiment_doc_vector_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate Gaussian naive Bayes and logistic regression on jointly trained document vectors."""
    return run_doc_vector_models(
        read_table(spark, data_dir, "posts"), Output(spark, out_dir)
    )


def sentiment_pretrained_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate Gaussian naive Bayes and logistic regression on inferred document vectors.

    The document vectors are inferred from frozen pretrained word vectors.
    """
    posts = read_table(spark, data_dir, "posts")
    word_vectors = read_valid_word_vectors(spark, data_dir)
    return run_pretrained_models(
        posts, word_vectors, WORD_VECTOR_DIM, Output(spark, out_dir)
    )


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's total token count and its tokens after stop word removal."""
    posts, word_lists = _load_inputs(spark, data_dir)
    return remove_stop_words(tokenise_posts(posts), get_word_list(word_lists, "stop"))


def sentiment_feature_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the words that discriminate between positive and negative training posts."""
    posts, word_lists = _load_inputs(spark, data_dir)
    return _select_feature_words(get_labelled_documents(posts), word_lists)


def binary_word_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each labelled post as a sparse binary vector over the selected words."""
    encoded, vocabulary, width = build_word_features(*_load_inputs(spark, data_dir))
    output = Output(spark, out_dir)
    output.table("words", vocabulary)
    vectors = encoded.select(
        "post_id", "split", "label", lit(width).alias("width"), "indices"
    )
    return output.table("vectors", vectors)


def bernoulli_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test posts with Bernoulli naive Bayes over the selected words."""
    encoded, _, width = build_word_features(*_load_inputs(spark, data_dir))
    model = fit_word_bayes(encoded, width)
    return bayes_predictions(
        encoded.filter(col("split") == "test"), model, "post_id", "label"
    )


def fit_word_bayes(encoded: DataFrame, width: int) -> BernoulliBayes | None:
    """Fit Bernoulli naive Bayes on the training documents from :func:`build_word_features`."""
    return fit_bernoulli(_get_examples(encoded, "train"), width)


def logistic_word_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a logistic model, and return each selected word's positive-class weight."""
    encoded, vocabulary, width = build_word_features(*_load_inputs(spark, data_dir))
    model = fit_logistic(
        _with_binary_values(materialize(_get_examples(encoded, "train"))), width
    )
    if model is None:
        return create_local_df(
            spark, [], "word string, documents bigint, weight double, intercept double"
        )
    output = Output(spark, out_dir)
    model.save(spark, output.path("model"))
    return output.table("words", vocabulary).select(
        "word",
        (col("pos_docs") + col("neg_docs")).alias("documents"),
        constant_vector(model.weights)[col("index")].alias("weight"),
        lit(model.intercept).alias("intercept"),
    )


def mean_document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each post as the mean of its pretrained word vectors."""
    documents = tokenise_posts(read_table(spark, data_dir, "posts"))
    return mean_vectors(
        documents, read_valid_word_vectors(spark, data_dir), WORD_VECTOR_DIM
    )


def gaussian_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test posts with Gaussian naive Bayes over their mean word vectors."""
    documents = get_labelled_documents(read_table(spark, data_dir, "posts"))
    vectors = mean_vectors(
        documents, read_valid_word_vectors(spark, data_dir), WORD_VECTOR_DIM
    )
    vectors = materialize(vectors.withColumnRenamed("vec", "values"))
    model = fit_gaussian(_get_examples(vectors, "train"), WORD_VECTOR_DIM)
    return bayes_predictions(
        vectors.filter(col("split") == "test"), model, "post_id", "label"
    )


def frozen_document_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer and save a vector for every post, using the frozen pretrained word vectors.

    Labels are not used. A post with no in-vocabulary words gets a zero vector.
    """
    posts = read_table(spark, data_dir, "posts").select("post_id", "body").distinct()
    sentences = materialize(
        posts.select("post_id", tokens("body")).toDF("sentence_id", "words")
    )
    vectors = infer_document_vectors(
        sentences, read_valid_word_vectors(spark, data_dir), WORD_VECTOR_DIM
    )
    return Output(spark, out_dir).table("vectors", vectors.toDF("post_id", "vec"))


def lexicon_label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of lexicon-based predictions against the true labels."""
    posts, word_lists = _load_inputs(spark, data_dir)
    labelled = posts.filter(col("label").isin(*LABELS)).select(
        "post_id", "label", "body"
    )
    classified_tokens = classify_tokens(
        labelled.distinct(), sentiment_lexicon(word_lists), ["post_id", "label"]
    )
    net_score = col("positive") - col("negative")
    predicted_label = (
        when(net_score > 0, "pos").when(net_score < 0, "neg").otherwise("neutral")
    )
    predictions = (
        classified_tokens.groupBy("post_id", "label")
        .agg(*sentiment_counts())
        .select("label", predicted_label)
    )
    matrix = confusion_matrix(
        predictions.toDF("actual", "predicted"), LABELS, (*LABELS, "neutral")
    )
    return matrix.toDF("label", "verdict", "posts")
