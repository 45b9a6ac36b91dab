"""The command line: run one operator on Parquet files, and write its full output."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, struct

from emberkit.llm import queries
from emberkit.llm.class_model import ClassModel, fit_class_model
from emberkit.llm.digest_index import DigestIndex
from emberkit.llm.documents import (
    filter_kept_rows,
    lookup_rows_by_key,
    file_order_key,
    replace_texts,
)
from emberkit.llm.examples import training_examples
from emberkit.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces_in_order,
)
from emberkit.llm.page_archive import build_page_chunks
from emberkit.llm.periodic_runs import collapse_runs
from emberkit.llm.quality_model import FtrlConfig, QualityModel
from emberkit.llm.repeated_spans import remove_repeated_spans
from emberkit.llm.repeated_windows import remove_repeated_windows
from emberkit.llm.rule_cascade import Cascade
from emberkit.llm.simhash import find_near_duplicates
from emberkit.llm.toxicity import Lexicon, learn_lexicon
from emberkit.llm.vector_codes import Codebooks, fit_codebooks
from emberkit.llm.warc import write_archives
from emberkit.runtime import build_session, scratch
from emberkit.sources.outputs import Output

Arguments = argparse.Namespace

_parser = argparse.ArgumentParser(prog="emberkit.llm", description=__doc__)
_subparsers = _parser.add_subparsers(metavar="command", required=True)

_LABELS_HELP = "Parquet labels to learn from, if there is no --model"
_MODEL_HELP = "the model folder of an earlier run"


def _register_command(**options: str) -> Callable:
    """Register a function as the command of its name, with a help text for each option."""

    def register(run: Callable) -> Callable:
        name = run.__name__.replace("_", "-")
        parser = _subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        parser.add_argument("table", help="Parquet input")
        parser.add_argument("out", help="output folder; the rows go to <out>/result")
        for option, text in options.items():
            parser.add_argument(f"--{option}", help=text)
        parser.set_defaults(run=run)
        return run

    return register


def _model(table: DataFrame, args: Arguments, kind: type, fit: Callable):
    """The saved model, or else one fitted to ``table`` and saved as ``<out>/model``."""
    if args.model:
        return kind.load(table.sparkSession, args.model)
    model = fit(table)
    model.save(table.sparkSession, f"{args.out}/model")
    return model


def _load_training_examples(docs: DataFrame, args: Arguments, label: str) -> DataFrame:
    if not args.labels:
        _parser.error("give --labels or --model")
    return training_examples(docs, docs.sparkSession.read.parquet(args.labels), label)


@_register_command(labels=_LABELS_HELP, model=_MODEL_HELP)
def drop_toxic(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep the documents that are not toxic."""
    model = _model(
        docs,
        args,
        Lexicon,
        lambda _: learn_lexicon(_load_training_examples(docs, args, "toxic")),
    )
    return model.civil(docs, queries.TOXICITY_THRESHOLD)


@_register_command(labels=_LABELS_HELP, model=_MODEL_HELP)
def drop_poor(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = _model(
        docs,
        args,
        QualityModel,
        lambda _: FtrlConfig().fit(_load_training_examples(docs, args, "quality")),
    )
    return lookup_rows_by_key(
        docs, model.score(docs).filter(col("score") >= queries.QUALITY_THRESHOLD)
    )


@_register_command(model=_MODEL_HELP)
def perplexity(docs: DataFrame, args: Arguments) -> DataFrame:
    """Score the documents by a class bigram model, learned from them if there is no --model."""
    return _model(docs, args, ClassModel, fit_class_model).score(docs)


@_register_command(model=_MODEL_HELP)
def compress_vectors(vectors: DataFrame, args: Arguments) -> DataFrame:
    """Write a code of eight bytes for each (vec_id, embedding)."""
    return _model(vectors, args, Codebooks, fit_codebooks).encode(vectors)


@_register_command()
def apply_rules(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return lookup_rows_by_key(docs, Cascade().tuned(docs).apply(docs).filter("kept"))


@_register_command(
    index="the digest index to check against and extend (default: <out>/index)"
)
def drop_copies(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep one document of each text that the index has not seen."""
    with DigestIndex(docs.sparkSession, args.index or f"{args.out}/index") as index:
        return filter_kept_rows(docs, index.add(docs))


@_register_command()
def drop_near_copies(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return filter_kept_rows(docs, find_near_duplicates(docs))


@_register_command()
def cut_passages(docs: DataFrame, args: Arguments) -> DataFrame:
    """Remove passages of 13 or more words that an earlier document has."""
    return replace_texts(docs, remove_repeated_windows(docs))


@_register_command()
def cut_spans(docs: DataFrame, args: Arguments) -> DataFrame:
    """Remove strings of 50 or more bytes that an earlier document has."""
    text = make_valid_utf8(col("kept").cast("string"))
    return replace_texts(docs, remove_repeated_spans(docs).withColumn("text", text))


@_register_command()
def cut_loops(docs: DataFrame, args: Arguments) -> DataFrame:
    """Reduce words that repeat four or more times in a row to their first occurrence."""
    others = struct("*").withField("text", lit("")).alias("row")
    rows = collapse_runs(docs, others).select(col("row").withField("text", col("text")))
    return rows.toDF("row").select("row.*")


@_register_command(
    schedule="Parquet (source, weights) (default: a tilt to weights 3, 1, 2, repeating)"
)
def mix(docs: DataFrame, args: Arguments) -> DataFrame:
    """Write the documents in training order, each as often as it is used."""
    schedule = docs.sparkSession.read.parquet(args.schedule) if args.schedule else None
    return lookup_rows_by_key(
        docs,
        queries.build_source_mix(docs, schedule).uses,
        order="position",
        words="part",
    )


@_register_command(
    tokenizer="a tokenizers JSON file (default: the word vocabulary in $TOKENIZER_DIR)"
)
def pack(docs: DataFrame, args: Arguments) -> DataFrame:
    """Write padded sequences of 4,096 token ids, numbered in the order of the documents."""
    window = queries.SEQUENCE_TOKENS
    tokenizer = args.tokenizer or queries.default_tokenizer_path()
    pieces = tokenize_into_pieces(
        docs, tokenizer, window, queries.END_ID, file_order_key().alias("order")
    )
    return assemble_sequences(pack_pieces_in_order(pieces, "order", window), window)


@_register_command()
def archive(pages: DataFrame, args: Arguments) -> DataFrame:
    """Write pages as WARC files in <out>/archives, and list those."""
    return write_archives(build_page_chunks(pages), f"{args.out}/archives")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, in the active session or else in a new one."""
    args = _parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch(spark):
        Output(spark, args.out).table(
            "result", args.run(spark.read.parquet(args.table), args)
        )


if __name__ == "__main__":
    main()
