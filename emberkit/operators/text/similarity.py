"""Similarity and analogy queries over ``(word, vec)`` embeddings. Vectors must be non-zero."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_min,
    array_repeat,
    arrays_zip,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    lit,
    lower,
    posexplode,
    size,
    split,
    struct,
    substr,
    transform,
    try_divide,
    zeroifnull,
    zip_with,
)

from emberkit.functions.arrays import normalize_rows
from emberkit.functions.text import strip, words
from emberkit.functions.vectors import (
    add,
    cosine,
    aggregate_elementwise,
    l2_norm,
    l2_normalize,
)
from emberkit.operators.ordering import collect_in_order, with_running_totals
from emberkit.operators.skew import lookup_join
from emberkit.operators.vectors.nearest import best, candidates
from emberkit.runtime import materialize

# Compare scores at this many decimals so that floating-point error does not break ties.
DECIMALS = 9
SECTION_PREFIX = ": "
METHODS = ("add", "multiply")


def parse_word_groups(lines: DataFrame) -> DataFrame:
    """Drop section headers and replace ``line`` with an array of its lower-cased ``words``."""
    lowercase_words = transform(words("line"), lambda word: lower(word))
    return (
        lines.filter(~col("line").startswith(SECTION_PREFIX))
        .withColumn("words", lowercase_words)
        .drop("line")
    )


def questions(lines: DataFrame) -> DataFrame:
    """Return the four-word analogy questions, read as "a is to b as c is to d"."""
    return parse_word_groups(lines).filter(size("words") == 4)


def with_vectors(groups: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add ``vecs`` to distinct rows with ``words``: each word's vector, or null if unknown."""
    exploded = groups.select("*", posexplode("words").alias("position", "word"))
    grouped = exploded.join(vectors.select("word", "vec"), "word", "left").groupBy(
        *groups.columns
    )
    return grouped.agg(collect_in_order("position", struct("vec"))["vec"].alias("vecs"))


def find_nearest_words(
    query_words: DataFrame, vectors: DataFrame, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each in-vocabulary word, excluding the word itself.

    Returns ``(word, place, neighbour, similarity)``.
    """
    queries = vectors.join(query_words, "word", "semi").withColumn("wanted", lit(k + 1))
    matches = candidates(
        queries.withColumnRenamed("word", "query"),
        vectors.withColumnRenamed("word", "item"),
        decimals=DECIMALS,
    )
    ranked = best(matches.filter("item <> query"), k).select(
        "query", "place", "item", "score"
    )
    return ranked.toDF("word", "place", "neighbour", "similarity")


def extract_section_terms(lines: DataFrame) -> DataFrame:
    """Return ``(question, word, sign)`` per section: sign 1 for b and d, and -1 for a and c."""
    is_header = col("line").startswith(SECTION_PREFIX).cast("int")
    sectioned = with_running_totals(
        lines.withColumn("opens", is_header), ["line_no"], section="opens"
    )
    section_name = concat(lit("section_"), "line_no").alias("question")
    section_names = sectioned.filter(col("opens") == 1).select("section", section_name)
    analogies = lookup_join(questions(sectioned), section_names, "section")
    exploded = analogies.select(
        "question", posexplode("words").alias("position", "word")
    )
    return exploded.select(
        "question", "word", (col("position") % 2 * 2 - 1).alias("sign")
    )


def find_nearest_to_terms(
    terms: DataFrame, vectors: DataFrame, width: int, k: int = 10
) -> DataFrame:
    """Find the ``k`` words nearest to each question's signed terms, for any number of terms.

    ``terms`` holds ``(question, word, sign)``, with sign 1 for positive terms and -1 for negative
    terms. Candidates are scored by cosine similarity to the signed sum of the unit vectors, and
    questions whose sum is near zero are dropped. Out-of-vocabulary words are ignored, duplicates
    count every time, and a question's own words are excluded from its results.

    Returns ``(question, place, word, similarity, added, subtracted)``.
    """
    added = col("added")
    subtracted = col("subtracted")
    term_counts = terms.groupBy(
        col("question").alias("query"), col("word").alias("item")
    ).agg(
        count_if(col("sign") > 0).alias("added"),
        count_if(col("sign") < 0).alias("subtracted"),
    )
    items = vectors.select("word", "vec").toDF("item", "vec")
    signed_vec = transform(l2_normalize("vec"), lambda x: x * (added - subtracted))
    targets = (
        term_counts.join(items, "item").withColumn("vec", signed_vec).groupBy("query")
    )
    targets = targets.agg(
        aggregate_elementwise("sum", "vec", width).alias("vec"),
        (count("*") + k).alias("wanted"),
        F.sum(added).alias("added"),
        F.sum(subtracted).alias("subtracted"),
    )
    queries = materialize(targets.filter(l2_norm("vec") >= 10.0**-DECIMALS))
    matches = candidates(queries, items, decimals=DECIMALS).join(
        term_counts, ["query", "item"], "anti"
    )
    answers = best(matches, k).join(queries, "query")
    answers = answers.select("query", "place", "item", "score", added, subtracted)
    return answers.toDF(
        "question", "place", "word", "similarity", "added", "subtracted"
    )


def most_similar(
    groups: DataFrame,
    vectors: DataFrame,
    positive: Sequence[int],
    negative: Sequence[int] = (),
    method: str = "add",
    k: int = 10,
) -> DataFrame:
    """Find the top ``k`` words per row, similar to ``positive`` and dissimilar to ``negative``.

    ``groups`` comes from :func:`with_vectors`, and both lists hold indices into its ``words``.
    The selected words are excluded from the results, and a row is dropped if any of them is out
    of vocabulary. Returns the input columns except ``vecs``, then ``place``, ``word`` and ``score``.

    Method "add" scores by cosine similarity to the signed sum of the unit vectors. Method
    "multiply" multiplies and divides the individual similarities (Levy and Goldberg, 2014).
    """
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}: choose from {', '.join(METHODS)}")
    positions = [*positive, *negative]
    num_positive = len(positive)

    def compute_scores(query_vecs: np.ndarray, item_vecs: np.ndarray) -> np.ndarray:
        terms = normalize_rows(query_vecs.reshape(-1, item_vecs.shape[1])).reshape(
            len(query_vecs), len(positions), -1
        )
        if method == "add":
            return (
                normalize_rows(
                    terms[:, :num_positive].sum(axis=1)
                    - terms[:, num_positive:].sum(axis=1)
                )
                @ item_vecs.T
            )
        similarities = (1 + terms.swapaxes(0, 1) @ item_vecs.T) / 2
        return similarities[:num_positive].prod(axis=0) / (
            similarities[num_positive:].prod(axis=0) + 0.000001
        )

    # Normalize each vector first, since the search only normalizes the concatenated vector.
    concatenated = concat(*[l2_normalize(get("vecs", i)) for i in positions])
    queries = groups.select(
        struct(*groups.drop("vecs").columns).alias("group"),
        concat_ws(" ", *[get("words", i) for i in positions]).alias("query"),
        concatenated.alias("vec"),
    ).dropna(subset="vec")
    matches = candidates(
        queries.select(
            "query", "vec", lit(k + len(positions)).alias("wanted")
        ).distinct(),
        vectors.withColumnRenamed("word", "item"),
        score=compute_scores,
        decimals=DECIMALS,
    )
    answers = best(matches.filter(~array_contains(split("query", " "), col("item"))), k)
    return queries.join(answers, "query").select(
        "group.*", "place", col("item").alias("word"), "score"
    )


def answer_analogies(
    analogies: DataFrame, vectors: DataFrame, method: str, k: int
) -> DataFrame:
    """Run :func:`most_similar` on analogies with vectors, with b and c positive and a negative."""
    return most_similar(
        analogies, vectors, positive=(1, 2), negative=(0,), method=method, k=k
    )


def evaluate_analogies(lines: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return ``(line_no, section, correct, incorrect, accuracy)`` per section, plus a total row.

    The total row has ``line_no`` -1. Only questions that are inside a section and have all four
    words in the vocabulary are evaluated.
    """
    is_header = col("line").startswith(SECTION_PREFIX).cast("int")
    sectioned = lines.select("line_no", "line", is_header.alias("opens"))
    sectioned = materialize(
        with_running_totals(sectioned, ["line_no"], section_no="opens").filter(
            "section_no > 0"
        )
    )
    analogies = with_vectors(questions(sectioned), vectors).filter(
        get("vecs", 3).isNotNull()
    )
    answers = answer_analogies(materialize(analogies), vectors, "add", k=1)
    results = answers.select(
        "section_no", (col("word") == get("words", 3)).alias("right")
    )

    section_name = strip(substr("line", lit(len(SECTION_PREFIX) + 1))).alias("section")
    headers = sectioned.filter("opens = 1").select(
        "section_no", "line_no", section_name
    )
    total_row = lines.sparkSession.sql(
        "SELECT -1L AS section_no, -1L AS line_no, 'total' AS section"
    )
    rollup_rows = results.withColumn(
        "section_no", explode(array("section_no", lit(-1)))
    )
    num_correct = count_if("right")
    num_evaluated = count("right")
    return (
        headers.union(total_row)
        .unionByName(rollup_rows, allowMissingColumns=True)
        .groupBy("section_no")
        .agg(
            F.max("line_no").alias("line_no"),
            F.max("section").alias("section"),
            num_correct.alias("correct"),
            (num_evaluated - num_correct).alias("incorrect"),
            try_divide(num_correct, num_evaluated).alias("accuracy"),
        )
        .drop("section_no")
    )


def find_outlier_words(groups: DataFrame, width: int) -> DataFrame:
    """Find the in-vocabulary word least similar to its group's mean.

    Returns ``(..., size, word, similarity)``.
    """
    in_vocab = F.filter(
        arrays_zip("words", "vecs"), lambda entry: entry["vecs"].isNotNull()
    )
    zero_vector = array_repeat(lit(0.0), width)
    vector_sum = aggregate(
        "known", zero_vector, lambda acc, entry: add(acc, l2_normalize(entry["vecs"]))
    )

    def score_word(entry, centroid):
        similarity = zeroifnull(cosine(entry["vecs"], centroid)).alias("similarity")
        return struct(
            F.round(similarity, DECIMALS), entry["words"].alias("word"), similarity
        )

    outlier = array_min(
        zip_with("known", array_repeat(vector_sum, size("known")), score_word)
    )
    scored = (
        groups.withColumn("known", in_vocab)
        .filter(size("known") > 0)
        .withColumn("odd", outlier)
    )
    keys = groups.drop("words", "vecs").columns
    return scored.select(
        *keys, size("known").alias("size"), "odd.word", "odd.similarity"
    )


def pair_and_set_similarity(analogies: DataFrame) -> DataFrame:
    """Compute each analogy's cosine similarity of a to b, and of mean(a, b) to mean(c, d)."""
    a, b, c, d = (get("vecs", i) for i in range(4))
    return analogies.select(
        *analogies.drop("words", "vecs").columns,
        size(array_compact("vecs")).alias("known"),
        cosine(a, b).alias("pair_similarity"),
        cosine(add(a, b), add(c, d)).alias("set_similarity"),
    )
