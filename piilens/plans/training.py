"""Train a named-entity tagger on texts with known names, store it, and measure it."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piilens.operators.tag_chain import NEVER, fit_moves, well_formed
from piilens.operators.token_model import OUTSIDE, TokenModel, fit_weights, tags_of, tokens
from piilens.session import materialize, ship_package

#: Features that the model keeps, the most frequent first: the bound on what reaches the driver.
KEPT_FEATURES = 50_000
INTERCEPT = ""
#: Begins the names of rows that hold moves in a stored model; no feature begins so.
MOVE = "move:"
#: Characters and most tokens of texts that train together in one task; bounds its memory.
SHARE, SHARE_TOKENS = 2_000_000, 500_000


def _shares(batches: Iterator[pd.DataFrame], place: Mapping[str, int]) -> Iterator[tuple[bool, list[list[str]], np.ndarray]]:
    """Words and tag numbers of texts that train together; texts that are ``apart`` never do so with others."""
    shares: dict[bool, tuple[list, list]] = {False: ([], []), True: ([], [])}
    for batch in batches:
        for text, names, apart in zip(batch["text"], batch["names"], batch["apart"], strict=True):
            found, (texts, tags) = tokens(text), shares[bool(apart)]
            texts.append([word for word, _, _ in found])
            tags += [place[tag] for tag in tags_of(found, [(n["label"], n["start"], n["end"]) for n in (names if names is not None else [])])]
            if len(tags) >= SHARE_TOKENS:
                yield bool(apart), texts, np.array(tags, np.int64)
                shares[bool(apart)] = ([], [])
    for apart, (texts, tags) in shares.items():
        if tags:
            yield apart, texts, np.array(tags, np.int64)


def train_tagger(texts: DataFrame, names: DataFrame, id_col: str, text_col: str, kept_features: int = KEPT_FEATURES) -> TokenModel:
    """Fit a :class:`TokenModel` on all ``texts`` and the ``names`` (id, label, start, end) in them.

    The texts are dealt into shares. Each trains weights of its own in one task,
    and the model takes their mean, in which a share counts for a feature as
    often as it has it. So the texts are read once, however many there are.
    Moves between tags are learned on a fifth of the texts, judged by the
    weights of the other four fifths: a model is surer of texts that it has
    seen, and would leave nothing for the moves to mend. Null texts teach
    nothing; without any name the model finds none.
    """
    ship_package(texts.sparkSession)
    known = names.groupBy(id_col).agg(F.collect_set(F.struct("label", "start", "end")).alias("names"))
    rows = texts.where(F.col(text_col).isNotNull()).join(known, id_col, "left").select(F.col(text_col).alias("text"), "names")
    size = texts.agg(F.sum(F.length(text_col))).first()[0] or 0
    apart = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    rows = materialize(rows.withColumn("apart", apart).repartition(size // SHARE + 1))
    labels = sorted(r["label"] for r in rows.select(F.explode("names.label").alias("label")).distinct().collect())
    tags = tuple(sorted([OUTSIDE, *(f"{at}-{label}" for at in "BI" for label in labels)]))
    if not labels:
        return TokenModel(uuid.uuid4().hex, tags, (), np.zeros((1, 1)), well_formed(tags))
    shares = materialize(_share_weights(rows, tags, kept_features))
    moves = _learned_moves(rows.where("apart").repartition(size // SHARE // 5 + 1), _mean_model(shares.where("not apart"), tags, kept_features))
    return _mean_model(shares, tags, kept_features, moves)


def _share_weights(rows: DataFrame, tags: tuple[str, ...], kept_features: int) -> DataFrame:
    """``apart, feature, often`` and a weight per tag: what each share of the texts has learned."""
    place = {tag: i for i, tag in enumerate(tags)}
    columns = [f"w{i}" for i in range(len(tags))]

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for apart, texts, known in _shares(batches, place):
            names, often, weights = fit_weights(texts, known, len(tags), kept_features)
            learned = pd.DataFrame(weights, columns=columns)
            learned.insert(0, "often", np.append(often, len(known)))
            learned.insert(0, "feature", [*names, INTERCEPT])
            learned.insert(0, "apart", apart)
            yield learned

    return rows.mapInPandas(learn, "apart boolean, feature string, often long, " + ", ".join(f"{c} double" for c in columns))


def _mean_model(shares: DataFrame, tags: tuple[str, ...], kept_features: int, moves: np.ndarray | None = None) -> TokenModel:
    """The mean of the shares' weights for the most frequent features; without ``moves``, every well-formed one is equally good."""
    means = [(F.sum(F.col(f"w{i}") * F.col("often")) / F.sum("often")).alias(f"w{i}") for i in range(len(tags))]
    mean = shares.groupBy("feature").agg(F.sum("often").alias("often"), *means)
    kept = mean.orderBy(F.col("feature") != INTERCEPT, F.desc("often"), "feature").limit(kept_features + 1).toPandas()
    weights = kept[[f"w{i}" for i in range(len(tags))]].to_numpy()
    weights = np.vstack([weights[1:], weights[:1]]) if len(kept) else np.zeros((1, len(tags)))
    return TokenModel(uuid.uuid4().hex, tags, tuple(kept["feature"][1:]), weights, well_formed(tags) if moves is None else moves)


def _learned_moves(rows: DataFrame, judge: TokenModel) -> np.ndarray:
    """The mean of the moves that fit each share of the texts, by its number of tokens."""
    model = rows.sparkSession.sparkContext.broadcast(judge)
    place = {tag: i for i, tag in enumerate(judge.tags)}

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = model.value()
        for _, texts, known in _shares(batches, place):
            lengths = np.array([len(own) for own in texts], np.int64)
            moves = fit_moves(tagger.scores(texts), lengths, known, judge_moves)
            yield pd.DataFrame({"move": np.arange(moves.size), "score": moves.ravel(), "often": len(known)})

    judge_moves = judge.moves
    mean = rows.mapInPandas(learn, "move long, score double, often long").groupBy("move").agg((F.sum(F.col("score") * F.col("often")) / F.sum("often")).alias("score"))
    mean = mean.toPandas().sort_values("move")["score"].to_numpy()
    return np.where(judge_moves > NEVER / 2, mean.reshape(judge_moves.shape), judge_moves) if len(mean) else judge_moves


def model_table(spark: SparkSession, model: TokenModel) -> DataFrame:
    """The model as rows ``feature, tags, weights``, to be stored as a table."""
    names = [*model.vocabulary, INTERCEPT, *(MOVE + tag for tag in model.tags), MOVE]
    rows = [(name, list(model.tags), w) for name, w in zip(names, [*model.weights.tolist(), *model.moves.tolist()], strict=True)]
    return spark.createDataFrame(rows, "feature string, tags array<string>, weights array<double>")


def stored_model(table: DataFrame) -> TokenModel:
    """The model that :func:`model_table` wrote; its size is bounded by the features kept in training.

    In tables without moves, every well-formed one is equally good.
    """
    rows = {r["feature"]: r for r in table.collect()}
    tags = tuple(rows[INTERCEPT]["tags"])
    vocabulary = sorted(name for name in rows if name != INTERCEPT and not name.startswith(MOVE))
    weights = lambda names: np.array([rows[name]["weights"] for name in names])
    moves = weights([*(MOVE + tag for tag in tags), MOVE]) if MOVE in rows else well_formed(tags)
    return TokenModel(uuid.uuid4().hex, tags, tuple(vocabulary), weights([*vocabulary, INTERCEPT]), moves)


def tagger_quality(found: DataFrame, known: DataFrame, key: list[str]) -> DataFrame:
    """Precision and recall per entity type; spans agree when ``key``, which holds ``entity_type``, is equal."""
    sides = found.select(*key).distinct().withColumn("found", F.lit(1)).join(
        known.select(*key).distinct().withColumn("known", F.lit(1)), key, "full"
    )
    both = F.count(F.when(F.col("found").isNotNull() & F.col("known").isNotNull(), 1))
    return sides.groupBy("entity_type").agg(
        F.count("known").alias("known_count"), F.count("found").alias("found_count"),
        F.try_divide(both, F.count("found")).alias("precision"), F.try_divide(both, F.count("known")).alias("recall"),
    )
