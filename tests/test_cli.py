"""End-to-end tests that run every CLI command on small synthetic files."""

import csv
from itertools import combinations, product
from random import Random

import pytest

from emberkit.cli import main
from tests.support import text_of

# Two triangles joined by a bridge, with a leaf vertex attached to the second.
NAMED_EDGES = [
    "Ann A,Bo",
    "Bo,Cy",
    "Cy,Ann A",
    "Cy,Di",
    "Di,Ed",
    "Ed,Flo",
    "Flo,Di",
    "Flo,Gus",
]
VECTORS = [
    "5 3",
    "king 1 1 0",
    "man 0 1 0",
    "woman 0 0 1",
    "queen 1 0 1",
    "stone -1 0 0",
]


class CliRunner:
    """Writes input files to a directory, runs commands on them, and reads their reports."""

    def __init__(self, work_dir):
        self.folder, self._runs = work_dir, 0

    def write(self, name: str, lines) -> str:
        (self.folder / name).parent.mkdir(exist_ok=True)
        (self.folder / name).write_text("".join(f"{line}\n" for line in lines))
        return str(self.folder / name)

    def run(self, *args) -> None:
        self._runs += 1
        self.out = self.folder / f"out{self._runs}"
        main([*map(str, args), "--out", str(self.out)])

    def report(self, name: str, *columns: str) -> list[tuple]:
        header, *lines = text_of(self.out / "reports" / name)
        rows = csv.DictReader([header, *(line for line in lines if line != header)])
        return sorted(tuple(row[column] for column in columns) for row in rows)


@pytest.fixture
def shell(spark, tmp_path) -> CliRunner:
    return CliRunner(tmp_path)


@pytest.mark.parametrize(
    "words",
    [
        ["ad-revenue", "cheapest", "bids", "log"],
        ["find-communities", "attributes", "edges"],
        ["classify-sentiment", "folder", "pretrained"],
    ],
    ids=["unknown policy", "no alpha", "no vectors"],
)
def test_invalid_arguments_are_rejected(shell, words):
    with pytest.raises(SystemExit):
        shell.run(*words)


def test_ad_revenue_respects_query_log_order(shell):
    bids = shell.write(
        "bids.csv", ["a,k,b,c", '1,"red, dry",2.0,2', "1,white,1.5,", "2,white,0.25,10"]
    )
    shell.run(
        "ad-revenue",
        "greedy",
        bids,
        shell.write("log.txt", ["white", "red, dry", "white"]),
    )
    assert shell.report("revenue", "policy", "revenue") == [("greedy", "1.75")]


def test_price_forecast(shell):
    rng = Random(0)
    for split, horizon in product(("train1", "train2", "test"), (90, 180, 360)):
        rows = [
            ",".join(f"{rng.gauss(0, 1):.3f}" for _ in range(horizon + 1))
            for _ in range(7)
        ]
        shell.write(f"in/{split}_{horizon}.csv", rows)
    shell.run("price-forecast", shell.folder / "in")
    ((fit_samples, test_samples, mse),) = shell.report(
        "blends", "fit_samples", "test_samples", "mse"
    )
    assert (fit_samples, test_samples) == ("6", "6") and float(mse) > 0


def test_auction_models(shell):
    rows = [f"Books,US,10,7,Mon,{5 + 20 * (i % 2)},5,{i % 2}" for i in range(20)]
    shell.run(
        "auction-models",
        shell.write("auctions.csv", ["a,b,c,d,e,f,g,h", *rows, "Books,US,x"]),
    )
    assert ("reduced", "8", "1.0") in shell.report(
        "models", "model", "validation_rows", "accuracy"
    )
    assert shell.report("significant_predictors", "feature") == [("close_price",)]


def test_line_fit(shell):
    shell.run(
        "line-fit", shell.write("points.csv", [f"{x},{2 * x}" for x in range(30, 60)])
    )
    (_, final_slope), initial_line = shell.report("lines", "line", "m")
    assert initial_line == ("start", "0.0") and float(final_slope) == pytest.approx(
        2, abs=0.01
    )


def test_artist_commands(spark, shell):
    plays = shell.write(
        "plays.txt",
        [f"{user} {artist} 3" for user, artist in product(range(9), range(9))],
    )
    aliases = shell.write("aliases.txt", ["8\t0"])
    artists = shell.write("artists.txt", [f"{i}\tBand {i}" for i in range(9)])
    shell.run("recommend-artists", plays, aliases, artists, "--count", 20)
    names = spark.read.parquet(f"{shell.out}/recommendations").select("name").collect()
    assert sorted(names) == sorted([(f"Band {i}",) for i in range(8)] * 9)
    shell.run("recommend-to", shell.out, artists, 4, 99, "--count", 2)
    assert shell.report("recommendations", "user_id", "place") == [
        ("4", "1"),
        ("4", "2"),
    ]
    assert shell.report("unknown_users", "user_id") == [("99",)]
    shell.run("rank-sweep", plays, aliases, "--ranks", 2)
    assert shell.report("ranks", "model_rank", "chosen") == [("2", "true")]


def test_predict_stars(shell):
    names = shell.write("names.tsv", ["id\tname", "1\tfirst", "2\tsecond"])
    header = "user\tmovie\trating\tday"
    train = shell.write(
        "train.tsv", [header, "7\t1\t4.5\t1", "8\t1\t5\t1", "8\t2\t2\t1"]
    )
    test = shell.write("test.tsv", [header, "7\t2\t2\t1", "9\t2\t2\t1"])
    shell.run(
        "predict-stars",
        train,
        test,
        *[names] * 4,
        "--walks",
        3,
        "--length",
        8,
        "--size",
        4,
    )
    assert shell.report("confusion", "cases") == [("0",)] * 24 + [("1",)]


def test_recommend_movies(spark, shell):
    names = shell.write("names.tsv", ["id\tname", "1\tfirst", "2\tsecond"])
    ratings = shell.write(
        "ratings.tsv", ["user\tmovie\trating", "7\t1\t4", "8\t1\t5", "8\t2\t2"]
    )
    shell.run(
        "recommend-movies",
        ratings,
        *[names] * 4,
        "--walks",
        3,
        "--length",
        8,
        "--size",
        4,
    )
    (recommendation,) = spark.read.parquet(f"{shell.out}/recommendations").collect()
    assert recommendation[:4] == (7, 1, 2, "second")


def test_community_commands(shell):
    attributes = shell.write("attributes.csv", ["a,b", *["1,0"] * 4, *["0,1"] * 4])
    cliques = [f"{a} {b}" for a, b in combinations(range(8), 2) if a // 4 == b // 4]
    edges = shell.write("edges.txt", [*cliques, "3 4"])
    shell.run("find-communities", 1, attributes, edges)
    communities_dir = shell.out / "communities"
    assert text_of(communities_dir) == ["0,1,2,3", "4,5,6,7"]
    shell.run("compare-influence", attributes, edges, communities_dir)
    assert ("1", "2", "2") in shell.report("curves", "timestep", "graph", "attributes")


def test_commands_for_large_networks(spark, shell):
    attributes = shell.write("attributes.csv", ["a,b", "1,0", "0,1", "1,0", "0.1,1"])
    shell.run(
        "find-communities", 0, attributes, shell.write("edges.txt", ["0 1"]), "--large"
    )
    assert text_of(shell.out / "communities") == ["0,2", "1,3"]
    shell.run("similar-members", 0.9, attributes, "--exact")
    assert spark.read.parquet(f"{shell.out}/pairs").select("a", "b").collect() == [
        (1, 3)
    ]


def test_tuned_pipeline_labels_new_texts(spark, shell):
    for split, label in product(("train", "test"), ("pos", "neg")):
        shell.write(f"in/{split}-{label}.txt", [f"very {label}"] * 4)
    shell.run("tune-sentiment", shell.folder / "in", "--shares", 0.1, 0.5, "--folds", 2)
    tuning_results = set(shell.report("tuning", "min_share", "chosen"))
    assert tuning_results == {("0.100", "false"), ("0.500", "true")}
    shell.run(
        "apply-chain",
        shell.out / "models/bayes",
        shell.write("new.txt", ["so neg", "POS"]),
    )
    labels_df = spark.read.parquet(f"{shell.out}/labels").drop("probability")
    assert sorted(labels_df.collect()) == [(0, "neg"), (1, "pos")]


def test_document_vector_pipeline_labels_new_texts(spark, shell):
    for split, label in product(("train", "test"), ("pos", "neg")):
        shell.write(f"in/{split}-{label}.txt", [label, f"very {label}"])
    vectors = shell.write(
        "vectors.txt", ["4 2", "pos 1 0", "neg -1 0", "very 0 1", "fab 2 0"]
    )
    with pytest.raises(SystemExit):
        shell.run("fit-vector-chains", shell.folder / "in", "mean")
    shell.run("fit-vector-chains", shell.folder / "in", "mean", "--vectors", vectors)
    new_texts = shell.write("new.txt", ["so neg", "FAB"])
    shell.run("apply-chain", shell.out / "models/mean/logistic", new_texts)
    labels_df = spark.read.parquet(f"{shell.out}/labels").drop("probability")
    assert sorted(labels_df.collect()) == [(0, "neg"), (1, "pos")]


@pytest.mark.parametrize("method", ["words", "pretrained"])
def test_classify_sentiment(shell, method):
    for split, (label, word) in product(
        ("train", "test"), {"pos": "queen", "neg": "stone"}.items()
    ):
        shell.write(
            f"in/{split}-{label}.txt",
            [f"the {word} {word} " + "man " * (i % 2) for i in range(12)],
        )
    shell.run(
        "classify-sentiment",
        shell.folder / "in",
        method,
        "--vectors",
        shell.write("v.txt", VECTORS),
    )
    assert shell.report("comparison", "model", "accuracy") == [
        ("bayes", "1.0"),
        ("logistic", "1.0"),
    ]


def test_labels_new_texts_and_cleans_up_intermediate_files(spark, shell, settings):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    settings("spark.checkpoint.dir", str(shell.folder / "shared"))
    for split, label in product(("train", "test"), ("pos", "neg")):
        shell.write(f"in/{split}-{label}.txt", [f"very {label}"] * 6)
    shell.run("classify-sentiment", shell.folder / "in", "words")
    shell.run("label-texts", shell.out, shell.write("new.txt", ["rather neg", "POS"]))
    scores_df = spark.read.parquet(f"{shell.out}/scores")
    labels_df = scores_df.select("post_id", "bayes_label", "logistic_label")
    assert sorted(labels_df.collect()) == [(0, "neg", "neg"), (1, "pos", "pos")]
    assert (shell.folder / "shared").exists()
    assert not any(path.is_file() for path in (shell.folder / "shared").rglob("*"))


def test_corpus_commands(spark, shell):
    corpus = shell.write("corpus.txt", ["The/at dog/nn ./.", "", "A/at dog/nn"])
    shell.run("number-sentences", corpus)
    assert sorted(spark.read.parquet(f"{shell.out}/sentences").collect())[1] == (
        "SENT_1",
        [],
    )
    shell.run(
        "train-words", corpus, "--layout", "tagged", "--size", 4, "--min-count", 1
    )
    assert text_of(shell.out / "vectors")[0] == "3 4"
    assert text_of(shell.out / "vocabulary") == ["dog/nn 2", "a/at 1", "the/at 1"]


def test_word_model_supports_repeated_updates(spark, shell):
    corpus = shell.write("text.txt", ["a b c a"] * 9)
    train_args = ("--epochs", 1, "--size", 4)
    shell.run("train-words", corpus, *train_args)
    for _ in range(2):
        shell.run(
            "update-words",
            shell.out,
            shell.write("new.txt", ["a new b"]),
            "--epochs",
            1,
        )
    model = spark.read.parquet(f"{shell.out}/word_vectors").collect()
    assert sorted(row[:2] for row in model) == [("a", 20), ("b", 11), ("c", 9)]
    assert all(len(row.vec) == 4 for row in model)


def test_directed_closeness_command(shell):
    shell.run("closeness", shell.write("arcs.csv", ["a,b", "b,c"]), "--directed")
    assert shell.report("closeness", "vertex", "reachable") == [
        ("a", "2"),
        ("b", "1"),
        ("c", "0"),
    ]


def test_word_vector_commands(shell):
    vectors = shell.write("vectors.txt", VECTORS)
    shell.run(
        "similar-words",
        vectors,
        "king",
        "woman",
        "--unlike",
        "man",
        "--method",
        "multiply",
    )
    assert shell.report("similar_words", "place", "word") == [
        ("1", "queen"),
        ("2", "stone"),
    ]
    with pytest.raises(SystemExit):
        shell.run("similar-words", vectors, "emperor")
    shell.run(
        "grade-vectors",
        vectors,
        shell.write("q.txt", [": royal", "man king woman queen"]),
    )
    assert shell.report("analogies", "section", "accuracy") == [
        ("royal", "1.0"),
        ("total", "1.0"),
    ]


def test_count_sentiment(shell, caplog):
    shell.write("in/messages.txt", ["up and up", "down"])
    lexicons = shell.write("praise", ["up"]), shell.write("blame", ["down"])
    shell.run(
        "count-sentiment",
        shell.folder / "in",
        *lexicons,
        "--interval",
        0.2,
        "--duration",
        1,
    )
    assert "'positive_total': 2, 'negative_total': 1" in caplog.text
