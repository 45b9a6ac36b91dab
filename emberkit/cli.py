"""The command line: each command reads its input files, runs one job and logs its reports."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from emberkit import plans
from emberkit.functions.text import tagged_tokens, words
from emberkit.functions.vectors import is_valid_vector
from emberkit.operators.ads.policies import POLICIES
from emberkit.operators.graph.closeness import exact_closeness
from emberkit.operators.graph.edges import VERTEX_KEY, index_vertices, simple_edges
from emberkit.operators.graph.outward import outward_closeness
from emberkit.operators.text.corpus import rechunk, tag_lines
from emberkit.operators.text.embedding import Training, learn_word_vectors
from emberkit.operators.text.lexicon import sentiment_lexicon
from emberkit.operators.text.similarity import (
    METHODS,
    evaluate_analogies,
    most_similar,
    with_vectors,
)
from emberkit.plans import (
    ads,
    auctions,
    communities,
    corpus,
    listening,
    movies,
    networks,
    prices,
    sentiment,
    vector_chains,
)
from emberkit.runtime import build_session, materialize, scratch, create_local_df
from emberkit.sources import delimited
from emberkit.sources.graph_files import EDGE_LIST_DIALECTS, read_edge_list
from emberkit.sources.lines import read_lines, read_tagged_sentences, read_word_stream
from emberkit.sources.outputs import Output
from emberkit.sources.vector_files import read_word_vectors, write_word_vectors
from emberkit.streaming.feeds import read_kafka_stream, read_text_stream
from emberkit.streaming.sentiment import SentimentTotals

log = logging.getLogger("emberkit")

Arguments = argparse.Namespace

_parser = argparse.ArgumentParser(prog="emberkit", description=__doc__)
_subparsers = _parser.add_subparsers(metavar="command", required=True)


def _option(*names: str, **settings) -> tuple:
    return names, settings


def _register_command(*options: tuple) -> Callable:
    """Register a function as the command of its name, described by its docstring."""

    def register(run: Callable) -> Callable:
        name = run.__name__.replace("_", "-")
        parser = _subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        for names, settings in options:
            parser.add_argument(*names, **settings)
        parser.add_argument(
            "--out", help="output folder (default: a new one in the shared folder)"
        )
        parser.set_defaults(run=run)
        return run

    return register


def _options_from_dataclass(settings: type) -> list[tuple]:
    """One option for each field of a dataclass."""
    return [
        _option(
            f"--{f.name.replace('_', '-')}",
            type=f.type,
            default=f.default,
            help="default: %(default)s",
        )
        for f in fields(settings)
    ]


def _dataclass_from_args(settings: type, args: Arguments):
    return settings(
        **{field.name: getattr(args, field.name) for field in fields(settings)}
    )


def discover_table_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of ``emberkit.plans`` that takes a session and a folder of tables."""
    found = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            takes_folder = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                takes_folder
                and function.__module__ == module.name
                and not name.startswith("_")
            ):
                found[name] = function
    return found


@_register_command(
    _option(
        "name",
        choices=sorted(discover_table_queries()),
        metavar="name",
        help="one of: %(choices)s",
    ),
    _option("tables", help="folder of Parquet tables"),
)
def query(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Run a named query on a folder of tables, and write its result as Parquet."""
    run = discover_table_queries()[args.name]
    writes_files = "out_dir" in inspect.signature(run).parameters
    result = (
        run(spark, args.tables, output.folder)
        if writes_files
        else run(spark, args.tables)
    )
    output.table("result", result).show()


@_register_command(
    _option("policy", choices=POLICIES),
    _option("bids", help="CSV with a header: advertiser, keyword, bid, budget"),
    _option("queries", help="text with one keyword per line"),
)
def ad_revenue(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Report the revenue and competitive ratio of an ad allocation policy."""
    bids = delimited.read_bids(spark, args.bids)
    queries = delimited.read_query_log(spark, args.queries)
    ads.run_revenue_report(bids, materialize(queries), output, [args.policy])


@_register_command(
    _option("folder", help="holds <train1|train2|test>_<90|180|360>.csv")
)
def price_forecast(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Forecast price changes from similar past windows."""
    prices.run_price_forecast(
        materialize(delimited.read_price_windows(spark, args.folder)), output
    )


@_register_command(_option("auctions", help="CSV with a header"))
def auction_models(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Compare three logistic models of which auctions are competitive."""
    auctions.run_auction_models(delimited.read_auctions(spark, args.auctions), output)


@_register_command(_option("points", help="CSV of x and y, without a header"))
def line_fit(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Fit a line by penalised gradient descent."""
    auctions.run_line_fit(delimited.read_points(spark, args.points), output)


_PLAYS_OPTION = _option("plays", help="blank-separated text: user, artist, count")
_ALIASES_OPTION = _option("aliases", help="tab-separated text: misspelled id, right id")


@_register_command(
    _PLAYS_OPTION,
    _ALIASES_OPTION,
    _option("--ranks", type=int, nargs="+", default=listening.RANKS),
)
def rank_sweep(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Choose the rank of an artist recommender by top-X overlap."""
    catalog = delimited.read_catalog(spark, {"aliases": args.aliases})
    listening.run_rank_sweep(
        delimited.read_plays(spark, args.plays), catalog, output, args.ranks
    )


@_register_command(
    _PLAYS_OPTION,
    _ALIASES_OPTION,
    _option("artists", help="tab-separated text: id, name"),
    _option("--count", type=int, default=5, help="artists per listener"),
)
def recommend_artists(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Recommend named artists to every listener."""
    catalog = delimited.read_catalog(
        spark, {"aliases": args.aliases, "artists": args.artists}
    )
    plays = delimited.read_plays(spark, args.plays)
    listening.run_recommendations(plays, materialize(catalog), output, args.count)


@_register_command(
    _option("saved", help="the output folder of recommend-artists"),
    _option("artists", help="tab-separated text: id, name"),
    _option("users", type=int, nargs="+", help="listener ids"),
    _option("--count", type=int, default=5, help="artists per listener"),
)
def recommend_to(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Recommend named artists to chosen listeners, from saved factors."""
    catalog = delimited.read_catalog(spark, {"artists": args.artists})
    users = create_local_df(spark, [(user,) for user in args.users], "user_id bigint")
    saved = Output(spark, args.saved)
    picks = listening.run_saved_recommendations(
        users, catalog, saved, output, args.count
    )
    shown = picks.drop("user_factors", "artist_factors")
    output.report("recommendations", shown.orderBy("user_id", "place"))


_MOVIE_FEEDS = ("movies", "directors", "actors", "genres")
_MOVIE_OPTIONS = [
    *[
        _option(feed, help="tab-separated with a header: movie, name")
        for feed in _MOVIE_FEEDS
    ],
    *_options_from_dataclass(movies.WalkSettings),
]
_RATINGS_HELP = "tab-separated ratings with a header"


def _load_movie_catalog(spark: SparkSession, args: Arguments) -> DataFrame:
    feeds = {feed: getattr(args, feed) for feed in _MOVIE_FEEDS}
    return materialize(delimited.read_catalog(spark, feeds))


@_register_command(
    *[_option(split, help=_RATINGS_HELP) for split in ("train", "test")],
    *_MOVIE_OPTIONS,
)
def predict_stars(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Predict movie ratings by embedding random walks."""
    train = delimited.read_ratings(spark, args.train, "train")
    test = delimited.read_ratings(spark, args.test, "test")
    settings = _dataclass_from_args(movies.WalkSettings, args)
    movies.run_star_prediction(
        _load_movie_catalog(spark, args), train, test, settings, output
    )


@_register_command(
    _option("ratings", help=_RATINGS_HELP),
    *_MOVIE_OPTIONS,
    _option("--count", type=int, default=5, help="movies per user"),
)
def recommend_movies(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Recommend named movies that they have not rated to every user."""
    train = materialize(delimited.read_ratings(spark, args.ratings, "train"))
    catalog = _load_movie_catalog(spark, args)
    settings = _dataclass_from_args(movies.WalkSettings, args)
    movies.run_movie_recommendations(catalog, train, settings, output, args.count)


@_register_command(
    _option("edges", help="edge list"),
    _option(
        "--dialect",
        choices=EDGE_LIST_DIALECTS,
        default="small",
        help="small: comma-separated; large: blank-separated, with a header line",
    ),
)
def degrees(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Write the degree distribution of a graph."""
    links = read_edge_list(
        spark, args.edges, *EDGE_LIST_DIALECTS[args.dialect], ids="string"
    )
    networks.run_degree_distribution(links, output)


_NAMED_EDGES_OPTION = _option(
    "edges", help="comma-separated edge list; vertices may be names"
)


def _with_vertex_names(per_vertex: DataFrame, names: DataFrame) -> DataFrame:
    return (
        per_vertex.join(names, VERTEX_KEY)
        .withColumn("vertex", col("name"))
        .drop("name")
    )


@_register_command(_NAMED_EDGES_OPTION)
def articulation(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Flag the vertices whose removal breaks a graph apart."""
    links, names = index_vertices(read_edge_list(spark, args.edges, ids="string"))
    output.report(
        "articulation_points",
        _with_vertex_names(networks.articulation_flags(links), names),
    )


@_register_command(
    _NAMED_EDGES_OPTION,
    _option("--directed", action="store_true", help="follow edges one way"),
)
def closeness(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Rank the vertices of a graph by exact closeness."""
    links, names = index_vertices(read_edge_list(spark, args.edges, ids="string"))
    if args.directed:
        scored = outward_closeness(materialize(links.distinct()), None)
        order = desc("closeness")
    else:
        scored = exact_closeness(names, materialize(simple_edges(links)))
        order = "place"
    output.report(
        "closeness",
        _with_vertex_names(scored, names).orderBy("network", order, "vertex"),
    )


_ATTRIBUTES_OPTION = _option(
    "attributes", help="numeric CSV with a header; row i describes vertex i"
)
_FRIENDSHIPS_OPTION = _option("friendships", help="blank-separated edge list")


def _load_attributed_graph(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame, int]:
    members, width = delimited.read_attributes(spark, args.attributes)
    vertices = materialize(communities.member_vertices(members, width))
    links = read_edge_list(spark, args.friendships, " ")
    return vertices, materialize(communities.friendships(vertices, links)), width


@_register_command(
    _option("alpha", type=float, help="0 weighs attributes only, 1 friendships only"),
    _ATTRIBUTES_OPTION,
    _FRIENDSHIPS_OPTION,
    _option(
        "--large", action="store_true", help="move all members at once, not one by one"
    ),
)
def find_communities(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Find communities from friendships and attributes, and write them as community files."""
    vertices, edges, width = _load_attributed_graph(spark, args)
    if args.large:
        communities.run_large_communities(vertices, edges, [args.alpha], width, output)
    else:
        communities.run_attributed_communities(vertices, edges, [args.alpha], output)


@_register_command(
    _option("threshold", type=float, help="least similarity: 1 / (2 - cosine)"),
    _ATTRIBUTES_OPTION,
    _option(
        "--exact", action="store_true", help="compare all pairs, so that none is missed"
    ),
)
def similar_members(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Write the groups of members with equal attributes, and the pairs of similar groups."""
    vertices = communities.member_vertices(
        *delimited.read_attributes(spark, args.attributes)
    )
    communities.run_threshold_pairs(
        materialize(vertices), args.threshold, output, args.exact
    )


@_register_command(
    _ATTRIBUTES_OPTION,
    _FRIENDSHIPS_OPTION,
    _option("communities", help="community files"),
)
def compare_influence(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Compare the spread of influence from communities and from attribute clusters."""
    vertices, edges, width = _load_attributed_graph(spark, args)
    communities.run_influence_comparison(
        vertices, edges, args.communities, width, output
    )


_VECTORS_HELP = "word vectors as text, with a header line"


def _load_word_vectors(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    vectors, width = read_word_vectors(spark, path)
    return materialize(vectors).filter(is_valid_vector("vec", width)), width


_TEXT_FOLDER_OPTION = _option(
    "folder", help="holds <train|test>-<pos|neg>.txt, one document per line"
)
_STOP_WORDS_OPTION = _option(
    "--stop-words", help="one per line (default: Spark's English list)"
)


def _load_stop_words(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.stop_words:
        return delimited.read_word_lists(spark, {"stop": args.stop_words})
    english = [
        ("stop", word) for word in StopWordsRemover.loadDefaultStopWords("english")
    ]
    return create_local_df(spark, english, "list_name string, line string")


@_register_command(
    _TEXT_FOLDER_OPTION,
    _option("method", choices=("words", "doc-vectors", "pretrained")),
    _STOP_WORDS_OPTION,
    _option("--vectors", help=f"{_VECTORS_HELP}, for method pretrained"),
)
def classify_sentiment(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Fit and test naive Bayes and logistic sentiment models."""
    if args.method == "pretrained" and not args.vectors:
        raise ValueError("method pretrained needs --vectors")
    posts = delimited.read_labelled_texts(spark, args.folder)
    if args.method == "doc-vectors":
        sentiment.run_doc_vector_models(posts, output)
    elif args.method == "pretrained":
        sentiment.run_pretrained_models(
            posts, *_load_word_vectors(spark, args.vectors), output
        )
    else:
        sentiment.run_word_models(posts, _load_stop_words(spark, args), output)


@_register_command(
    _TEXT_FOLDER_OPTION,
    _STOP_WORDS_OPTION,
    _option("--shares", type=float, nargs="+", default=sentiment.MIN_SHARES),
    _option("--folds", type=int, default=sentiment.FOLDS),
)
def tune_sentiment(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Cross-validate how common a selected word must be, and save each model's best chain."""
    posts = delimited.read_labelled_texts(spark, args.folder)
    sentiment.run_model_tuning(
        posts, _load_stop_words(spark, args), output, args.shares, args.folds
    )


@_register_command(
    _TEXT_FOLDER_OPTION,
    _option(
        "kinds",
        nargs="+",
        choices=("joint", "mean", "frozen"),
        help="of document vectors",
    ),
    _option("--vectors", help=f"{_VECTORS_HELP}, for the kinds mean and frozen"),
)
def fit_vector_chains(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Fit sentiment models on document vectors, and save each as one chain from text to label."""
    path, width = None, 0
    if args.vectors:
        known, width = _load_word_vectors(spark, args.vectors)
        output.table("word_vectors", known)
        path = output.path("word_vectors")
    available = vector_chains.standard_vectors(path, width)
    if not available.keys() >= set(args.kinds):
        raise ValueError("the kinds mean and frozen need --vectors")
    posts = delimited.read_labelled_texts(spark, args.folder)
    vector_chains.run_vector_chains(
        posts, {kind: available[kind] for kind in args.kinds}, output
    )


@_register_command(
    _option("chain", help="a model that tune-sentiment or fit-vector-chains saved"),
    _option("texts", help="text with one document per line"),
)
def apply_chain(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Label new texts with one saved chain; a text's id is its line number from 0."""
    posts = read_lines(spark, args.texts).toDF("post_id", "body")
    labelled = PipelineModel.load(args.chain).transform(posts)
    chance = vector_to_array("probability")[1].alias("probability")
    output.table("labels", labelled.select("post_id", chance, "predicted"))


@_register_command(
    _option("saved", help="the output folder of classify-sentiment with method words"),
    _option("texts", help="text with one document per line"),
)
def label_texts(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Score new texts with saved sentiment models; a text's id is its line number from 0."""
    posts = read_lines(spark, args.texts).toDF("post_id", "body")
    sentiment.run_saved_word_models(posts, Output(spark, args.saved), output)


_CORPUS_OPTION = _option("corpus", help="plain or compressed text")


@_register_command(
    _CORPUS_OPTION,
    _option(
        "--tagged",
        action="store_true",
        help="WORD/TAG pieces; lines are numbered per file",
    ),
)
def number_sentences(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Write each line of a corpus as a sentence that is tagged with its line number."""
    if args.tagged:
        output.table("sentences", read_tagged_sentences(spark, args.corpus))
    else:
        output.table("sentences", tag_lines(read_lines(spark, args.corpus)))


_LAYOUT_OPTION = _option(
    "--layout",
    choices=("lines", "stream", "tagged"),
    default="lines",
    help="a sentence per line, one unbroken stream of words, or lines of WORD/TAG pieces",
)


def _load_corpus_sentences(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.layout == "stream":
        sentences = rechunk(read_word_stream(spark, args.corpus)).drop("size")
    else:
        cut = tagged_tokens if args.layout == "tagged" else words
        sentences = read_lines(spark, args.corpus).select("line_no", cut("line"))
    return sentences.toDF("sentence_id", "words")


@_register_command(_CORPUS_OPTION, _LAYOUT_OPTION, *_options_from_dataclass(Training))
def train_words(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Learn word vectors from a corpus, and write them and their counts as a table and as text."""
    sentences = materialize(_load_corpus_sentences(spark, args))
    model = output.table(
        "word_vectors",
        learn_word_vectors(sentences, _dataclass_from_args(Training, args)),
    )
    vectors = model.withColumnRenamed("occurrences", "frequency")
    write_word_vectors(
        vectors, args.size, output.path("vectors"), output.path("vocabulary")
    )


@_register_command(
    _option("saved", help="the output folder of train-words or update-words"),
    _CORPUS_OPTION,
    _LAYOUT_OPTION,
    *_options_from_dataclass(Training),
)
def update_words(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Go on learning saved word vectors from new text; their size and vocabulary stay."""
    saved = Output(spark, args.saved)
    settings = _dataclass_from_args(Training, args)
    corpus.run_model_update(
        _load_corpus_sentences(spark, args), saved, settings, output
    )


@_register_command(
    _option("vectors", help=_VECTORS_HELP),
    _option("like", nargs="+", help="words that the answer should resemble"),
    _option("--unlike", nargs="+", default=[], help="words that it should not"),
    _option("--method", choices=METHODS, default="add"),
    _option("--count", type=int, default=10),
)
def similar_words(spark: SparkSession, args: Arguments, output: Output) -> None:
    """List the words most like some words and least like others."""
    vectors, _ = _load_word_vectors(spark, args.vectors)
    given = [*args.like, *args.unlike]
    asked = materialize(
        with_vectors(create_local_df(spark, [(given,)], "words array<string>"), vectors)
    )
    if unknown := [
        word for word, vec in zip(given, asked.first()["vecs"]) if vec is None
    ]:
        raise ValueError(f"no vector for: {', '.join(unknown)}")
    like = range(len(args.like))
    unlike = range(len(args.like), len(given))
    found = most_similar(asked, vectors, like, unlike, args.method, args.count)
    output.report("similar_words", found.drop("words").orderBy("place"))


@_register_command(
    _option("vectors", help=f"{_VECTORS_HELP}, the most frequent words first"),
    _option("questions", help="text of ': section' lines and four-word questions"),
    _option(
        "--vocabulary", type=int, default=30_000, help="how many of the words take part"
    ),
)
def grade_vectors(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Grade word vectors on an analogy test."""
    vectors = _load_word_vectors(spark, args.vectors)[0].filter(
        col("position") < args.vocabulary
    )
    grades = evaluate_analogies(read_lines(spark, args.questions), vectors)
    output.report("analogies", grades.orderBy("line_no"))


@_register_command(
    _option(
        "source", help="a folder in which text files appear, or with --kafka a topic"
    ),
    _option("positive", help="word list, one per line"),
    _option("negative", help="word list, one per line"),
    _option(
        "--kafka",
        metavar="SERVERS",
        help="bootstrap servers; needs Spark's Kafka connector",
    ),
    _option("--interval", type=float, default=10, help="seconds between batches"),
    _option("--duration", type=float, default=100, help="seconds to run"),
)
def count_sentiment(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Keep running totals of sentiment words over a message stream; the same --out resumes."""
    lists = delimited.read_word_lists(
        spark, {"positive": args.positive, "negative": args.negative}
    )
    if args.kafka:
        messages = read_kafka_stream(spark, args.kafka, args.source)
    else:
        messages = read_text_stream(spark, args.source)
    job = SentimentTotals(materialize(sentiment_lexicon(lists)), output.folder)
    job.run_for(messages, args.interval, args.duration)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, in the active session or else in a new one."""
    args = _parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    output = Output(spark, args.out)
    try:
        with scratch(spark):
            args.run(spark, args, output)
    except ValueError as refusal:
        _parser.error(str(refusal))
    log.info("output is in %s", output.folder)
