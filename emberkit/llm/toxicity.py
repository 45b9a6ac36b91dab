"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Each word is matched by a Levenshtein automaton over the lexicon's trie. A hit's evidence is its
term's weight, discounted per edit and scaled by context: down if the hit is quoted, or is reported
speech or negated within its clause, and up if it addresses the reader. A text's score is the
probability that at least one hit is abusive. The lexicon can be written by hand or learned from
labeled examples, which are also used to estimate how reliable each term's fuzzy matches are.
"""

import re
import string
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
)

from emberkit.llm.documents import select_keyed_texts
from emberkit.llm.levenshtein import LexiconAutomaton
from emberkit.llm.words import (
    Words,
    split_into_byte_strings,
    join_as_bytes,
    split_into_lists,
    map_texts,
    segments,
    split_batches,
    string_hashes,
)
from emberkit.operators.learning.saved import SavedModel
from emberkit.runtime import MaterializedTable, broadcast_object, materialize

# English cue words, grouped by how they affect a nearby term.
REPORTING_WORDS = (
    "call",
    "called",
    "calling",
    "calls",
    "quote",
    "said",
    "says",
    "term",
    "word",
    "wrote",
)
NEGATION_WORDS = ("aren't", "isn't", "never", "no", "not", "wasn't")
SECOND_PERSON_WORDS = ("u", "ur", "you", "you're", "your", "yourself")

# Multipliers applied to a hit's evidence.
QUOTED = 0.15
REPORTED = 0.4
DENIED = 0.4
ADDRESSED = 1.75
MISSPELLING_WEIGHT = 0.9

_QUOTE_MARKS = "\"'«»‘’“”„"
_PUNCTUATION = string.punctuation + _QUOTE_MARKS + "¡¿…"
_SEPARATORS = bytes.maketrans(b":;()-/<>[]_{|}", b",," + b" " * 12)
_CONTEXT_WORDS = 8
_NEAR_WORDS = 3

# A term's weight is its precision shrunk toward zero; at this support it is halved.
_SMOOTHING_COUNT = 10
# Prior for the fraction of a term's abusive uses that are misspelled.
_MISSPELLING_RATE = 0.02


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance: 0 for up to four letters, 1 for up to eight, else 2."""
    return min(2, (len(term) - 1) // 4)


def _iter_word_segments(
    texts: pa.Array, context: int = 0
) -> Iterator[tuple[Words, slice]]:
    """Split texts into words at whitespace and separators, marking clause ends with a period."""
    normalized = np.frombuffer(join_as_bytes(texts).translate(_SEPARATORS), np.uint8)
    normalized = split_into_byte_strings(
        normalized, pc.binary_length(texts).to_numpy()
    ).cast(pa.string())
    return segments(pc.replace_substring(normalized, ",", ". "), context, context)


def _is_elongated(form: str, term: str) -> bool:
    """Return whether ``form`` is ``term`` with some of its letters repeated."""
    return (
        re.fullmatch("".join(f"{re.escape(letter)}+" for letter in term), form)
        is not None
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def _context_weights(words: Words, hits: np.ndarray) -> np.ndarray:
    """Return the evidence multiplier for each position in ``hits``, based on its context window."""
    positions = hits[:, None] + np.arange(-_CONTEXT_WORDS, _CONTEXT_WORDS + 1)
    clipped = positions.clip(0, len(words.flat) - 1)
    same_text = (positions == clipped) & (
        words.text_of[clipped] == words.text_of[hits, None]
    )
    codes, inverse = np.unique(words.codes[clipped], return_inverse=True)
    context_words = words.distinct.take(codes)

    def match_pattern(pattern: str) -> np.ndarray:
        return (
            _to_numpy_mask(pc.match_substring_regex(context_words, pattern))[inverse]
            & same_text
        )

    def find_last_cue(cues: tuple[str, ...], lookahead: int = 0) -> np.ndarray:
        """Return the 1-based position of the last nearby cue in each hit's clause, or 0 if none."""
        is_cue = (
            _to_numpy_mask(pc.is_in(_normalize_words(context_words), pa.array(cues)))[
                inverse
            ]
            & same_clause
        )
        is_cue = is_cue[
            :, _CONTEXT_WORDS - _NEAR_WORDS : _CONTEXT_WORDS + lookahead + 1
        ]
        return (is_cue * np.arange(1, is_cue.shape[1] + 1)).max(axis=1)

    ends_clause = match_pattern(f"[.!?][{_QUOTE_MARKS}]*$")
    clause_ids = np.cumsum(ends_clause, axis=1) - ends_clause
    same_clause = same_text & (clause_ids == clause_ids[:, _CONTEXT_WORDS, None])

    opens_quote = match_pattern(f"^[{_QUOTE_MARKS}].")
    closes_quote = match_pattern(f"[{_QUOTE_MARKS}][.!?]*$")
    window_positions = np.arange(1, _CONTEXT_WORDS + 2)
    last_open = (opens_quote[:, : _CONTEXT_WORDS + 1] * window_positions).max(axis=1)
    last_close = (closes_quote[:, :_CONTEXT_WORDS] * window_positions[:-1]).max(axis=1)
    is_quoted = (last_open > last_close) & closes_quote[:, _CONTEXT_WORDS:].any(axis=1)
    # A second-person word ends the scope of an earlier negation.
    is_negated = find_last_cue(NEGATION_WORDS) > find_last_cue(SECOND_PERSON_WORDS)
    return np.select(
        [
            is_quoted,
            find_last_cue(REPORTING_WORDS) > 0,
            is_negated,
            find_last_cue(SECOND_PERSON_WORDS, _NEAR_WORDS) > 0,
        ],
        [QUOTED, REPORTED, DENIED, ADDRESSED],
        1.0,
    )


@dataclass(frozen=True)
class Lexicon(SavedModel):
    """Lowercase ``terms``, each weighted by the probability that a text using it directly is toxic.

    ``innocent`` is an allowlist of benign words that fuzzy-match a term. ``trust`` holds, per term,
    the probability that any other fuzzy match is a misspelling of it (default 1). Matches with
    repeated letters, or with digits and symbols in place of letters, are always fully trusted.
    """

    SCHEMA = "terms array<string>, weights array<double>, innocent array<string>, trust array<double>"

    terms: list[str]
    weights: list[float]
    innocent: list[str] = field(default_factory=list)
    trust: list[float] | None = None

    def automaton(self) -> LexiconAutomaton:
        """Build the automaton that matches the terms and their misspellings."""
        return LexiconAutomaton({term: allowed_edits(term) for term in self.terms})

    def evidence(self, form: str, term_index: int, edits: int) -> float:
        """Return the weight of a non-allowlisted word at edit distance ``edits`` from a term."""
        if not edits or _is_elongated(form, self.terms[term_index]):
            return self.weights[term_index]
        trust = self.trust[term_index] if self.trust and form.isalpha() else 1.0
        return self.weights[term_index] * (MISSPELLING_WEIGHT * trust) ** edits

    def _scorer(self, spark: SparkSession) -> Callable[[pa.Array], dict]:
        broadcast_model = broadcast_object(
            spark, (self, self.automaton(), frozenset(self.innocent))
        )

        def score_segment(
            words: Words, core_slice: slice
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return, per text, the log probability that no hit is abusive and the hit count."""
            lexicon, automaton, allowlist = broadcast_model.value
            forms = _normalize_words(words.distinct)
            term_indices, edits = automaton.match(forms)
            evidence = np.zeros(len(term_indices))
            matched = np.flatnonzero(term_indices >= 0)
            for code, form in zip(matched, forms.take(matched).to_pylist()):
                if not edits[code] or form not in allowlist:
                    evidence[code] = lexicon.evidence(
                        form, term_indices[code], edits[code]
                    )

            hits = core_slice.start + np.flatnonzero(
                (evidence > 0)[words.codes[core_slice]]
            )
            probabilities = np.minimum(
                evidence[words.codes[hits]] * _context_weights(words, hits), 0.999
            )
            text_indices = words.text_of[hits]
            n_texts = len(words.counts)
            return np.bincount(
                text_indices, np.log1p(-probabilities), n_texts
            ), np.bincount(text_indices, minlength=n_texts)

        def score_texts(texts: pa.Array) -> dict:
            segment_scores = (
                score_segment(*segment)
                for segment in _iter_word_segments(texts, _CONTEXT_WORDS)
            )
            log_prob_clean, n_hits = map(sum, zip(*segment_scores))
            return {"score": 1 - np.exp(log_prob_clean), "n_hits": n_hits}

        return score_texts

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, text_key, score, n_hits)``, scoring each row on its full text alone.

        Texts with no hits, including null and empty ones, score 0. Duplicate rows and null ids are
        scored normally. Other columns are ignored, and empty input returns no rows.
        """
        scorer = self._scorer(docs.sparkSession)
        return map_texts(
            select_keyed_texts(docs), scorer, "score double, n_hits bigint"
        )

    def civil(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged. Does not shuffle."""
        scorer = self._scorer(docs.sparkSession)

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [[], *(scorer(batch["text"])["score"] for batch in batches)]
                )
            )

        return docs.filter(
            score(coalesce(col("text").cast("string"), lit(""))) < threshold
        )


def _distinct_forms(texts: pa.Array) -> dict:
    segment_forms = []
    for words, _ in _iter_word_segments(texts):
        forms = _normalize_words(words.distinct).dictionary_encode()
        pair_keys = np.sort(words.text_of << 32 | forms.indices.to_numpy()[words.codes])
        text_indices, form_indices = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], 2**32
        )
        segment_forms.append(
            split_into_lists(
                forms.dictionary.take(form_indices),
                np.bincount(text_indices, minlength=len(texts)),
            )
        )
    if len(segment_forms) == 1:
        return {"forms": segment_forms[0]}
    long_text_forms = pa.concat_arrays(segment_forms).flatten().unique()
    return {
        "forms": split_into_lists(long_text_forms, np.array([len(long_text_forms)]))
    }


def _forms_with_neighbour_hashes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word occurrence with the hashes of its adjacent words, null at text boundaries."""
    for batch in split_batches(batches):
        for words, core_slice in _iter_word_segments(batch["text"], 1):
            forms = _normalize_words(words.distinct)
            hashes = string_hashes(forms)[0, words.codes].view(np.int64)
            prev_hashes = pa.array(
                np.roll(hashes, 1), mask=np.diff(words.text_of, prepend=-1) != 0
            )
            next_hashes = pa.array(
                np.roll(hashes, -1), mask=np.diff(words.text_of, append=-1) != 0
            )
            columns = [
                batch["text_key"].take(words.text_of),
                forms.take(words.codes),
                prev_hashes,
                next_hashes,
            ]
            yield pa.record_batch(columns, ["text_key", "word", "before", "after"])[
                core_slice
            ]


def _filter_by_support(
    candidates_df: DataFrame, toxic_texts_df: DataFrame, min_support: int
) -> DataFrame:
    """Return candidates that are dominant in at least ``min_support`` texts, with their ``support``.

    Support is the number of toxic texts containing a word, capped by its number of distinct
    neighbors on each side so that near-duplicates add little. A word is dominant in a text unless
    another candidate in that text has more than four times its support.
    """
    schema = "text_key bigint, word string, before bigint, after bigint"
    occurrences_df = toxic_texts_df.mapInArrow(_forms_with_neighbour_hashes, schema)
    occurrences_df = materialize(occurrences_df.join(candidates_df, "word"))
    neighbor_counts = (
        count_distinct(coalesce(side, "text_key")) for side in ("before", "after")
    )
    support = least("toxic", *neighbor_counts).alias("support")
    supported_df = (
        occurrences_df.groupBy(candidates_df.columns)
        .agg(support)
        .filter(col("support") >= min_support)
    )
    max_support = F.max("support").over(Window.partitionBy("text_key"))
    flagged_df = (
        occurrences_df.select("text_key", "word")
        .distinct()
        .join(supported_df, "word")
        .withColumn("leads", 4 * col("support") >= max_support)
    )
    return (
        flagged_df.filter("leads")
        .groupBy(supported_df.columns)
        .count()
        .filter(col("count") >= min_support)
    )


def _collect_bounded(df: DataFrame, max_rows: int, description: str) -> list:
    """Collect rows, raising above ``max_rows``: the model must fit on the driver and in each task."""
    rows = df.orderBy("word").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"the examples teach more than {max_rows} {description}; raise max_words"
        )
    return rows


def _estimate_misspelling_probabilities(
    terms: list[str], toxic_counts: Mapping[str, int], fuzzy_matches: list
) -> list[float]:
    """Estimate, for each term, the probability that an unseen fuzzy match is a misspelling.

    Fuzzy matches that occur in exactly one example estimate the rate of unseen ones (Good, 1953).
    Those from clean examples are weighed against the misspellings expected from ``toxic_counts``.
    """
    clean_singletons = Counter(
        row.term
        for row in fuzzy_matches
        if (row.clean, row.toxic) == (1, 0) and row.word.isalpha()
    )
    expected_misspellings = (
        _MISSPELLING_RATE * max(1, toxic_counts.get(term, 0)) for term in terms
    )
    return [
        expected / (expected + clean_singletons[term_index])
        for term_index, expected in enumerate(expected_misspellings)
    ]


def learn_lexicon(
    examples: DataFrame,
    seed_terms: Mapping[str, float] | None = None,
    min_support: int = 3,
    min_precision: float = 0.8,
    max_words: int = 1_000_000,
) -> Lexicon:
    """Learn a lexicon from ``(doc_id, text, label)`` rows and merge in any weighted ``seed_terms``.

    A word becomes a term if at least ``min_precision`` of the texts containing it are toxic, and it
    occurs with distinct neighbors in at least ``min_support`` toxic texts that no word with much
    higher support explains. This prevents benign words in a toxic text from being learned from its
    near-duplicates. Terms and allowlisted words are never truncated; more than ``max_words`` of
    either raises ValueError. Nothing is learned unless both classes are present.
    """
    labeled_df = select_keyed_texts(
        examples.filter(col("label").isin(0, 1)), "label"
    ).drop("doc_id")
    texts = MaterializedTable(labeled_df.distinct(), toxic=count_if(col("label") == 1))
    toxic = col("toxic")
    clean = col("clean")
    support = col("support")
    word_counts = MaterializedTable(
        map_texts(texts.frame, _distinct_forms, "forms array<string>")
        .select("label", explode("forms").alias("word"))
        .filter(col("word") != "")
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )

    n_toxic_texts = texts.metrics["toxic"]
    n_clean_texts = texts.rows - texts.metrics["toxic"]
    precision = toxic / (toxic + clean)
    candidates_df = word_counts.frame.filter(
        (toxic >= min_support)
        & (precision >= min_precision)
        & (toxic * n_clean_texts >= 2 * (clean + 1) * n_toxic_texts)
    )
    learned_terms = _filter_by_support(
        candidates_df, texts.frame.filter(col("label") == 1), min_support
    )
    weight = (precision * support / (support + _SMOOTHING_COUNT)).alias("weight")
    learned_terms = _collect_bounded(
        learned_terms.select("word", "toxic", weight), max_words, "terms"
    )
    weight_by_term = {
        row.word: row.weight
        for row in sorted(learned_terms, key=lambda row: -row.weight)
    }
    weight_by_term.update(seed_terms or {})
    terms = list(weight_by_term)
    weights = list(weight_by_term.values())

    automaton = Lexicon(terms, weights).automaton()
    matches_df = map_texts(
        word_counts.frame.filter(clean >= toxic).withColumn("text", col("word")),
        lambda words: dict(zip(("term", "edits"), automaton.match(words))),
        "term bigint, edits bigint",
    )
    fuzzy_matches = _collect_bounded(
        matches_df.filter(col("edits") > 0), max_words, "innocent words"
    )
    texts.discard()
    word_counts.discard()
    trust = _estimate_misspelling_probabilities(
        terms, {row.word: row.toxic for row in learned_terms}, fuzzy_matches
    )
    return Lexicon(terms, weights, [row.word for row in fuzzy_matches], trust)
