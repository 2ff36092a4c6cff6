"""Sampling documents so that sources, languages and topics reach target shares of tokens.

Iterative proportional fitting scales the tokens of every combination of categories
until each category has its target share; a document is then kept with a probability
proportional to its combination's scale. Topics are groups of texts with the same words.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

import warnings

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.session import new_run_dir

STEPS = 5  # fitting steps between two looks at the error
ROUNDS = 40  # looks at most
TOLERANCE = 1e-4  # largest relative error of a category's share
SPENT = 0.01  # share of the wanted tokens that may lie in combinations too small to supply them
SEED = 17
TOPICS = 12
TERMS = 1 << 13  # words are counted in so many buckets
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
CHARACTER_OR_WORD = rf"[{UNSPACED}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]+"
# Letters beyond the alphabets of Europe and the Near East: a quick look that finds all of UNSPACED, and more.
# None of them takes fewer than three bytes.
DISTANT = r"[\u0e00-\u1fff\u2c00-\x{10ffff}]"
# White space and punctuation of scripts that put spaces between words. Those below U+0100 are listed one by
# one: a regular expression looks such a list up in a table, but tries ranges one after another.
BETWEEN_WORDS = "[" + "".join(rf"\x{c:02x}" for c in range(256) if not chr(c).isalnum()) + r"\u2000-\u206f]+"

Targets = dict[str, float | dict[str, float]]
#: Exponents of the observed shares: below 1 they lift small categories.
TEMPERED: Targets = {"source": 0.5, "lang": 0.7, "topic": 1.0}


def text_words(text: Column) -> Column:
    """The words of a text, lower-cased; scripts without spaces count by character.
    Null and empty texts have none."""
    low = F.lower(text)
    spaced = F.array_remove(F.split(low, BETWEEN_WORDS), "")
    distant = (F.octet_length(text) > F.length(text) + 1) & text.rlike(DISTANT)
    found = F.when(distant, F.regexp_extract_all(low, F.lit(CHARACTER_OR_WORD), F.lit(0))).otherwise(spaced)
    return F.coalesce(found, F.array().cast("array<string>"))


def topic_of(counted: DataFrame, topics: int = TOPICS, seed: int = SEED) -> DataFrame:
    """Adds ``topic`` to a stored table with the texts' word counts in ``counts``: groups of
    texts that use the same words, found by k-means.

    All words of all texts count, each for less the more texts have it. The groups' centres
    are fitted on all texts with words, and every text goes to its nearest centre. Texts
    without words have the topic ``topic-none``.
    """
    worded = counted.where("tokens > 0")
    if worded.isEmpty():
        return counted.drop("counts").withColumn("topic", F.lit("topic-none"))
    weigh = IDF(inputCol="counts", outputCol="weights").fit(worded)
    scale = Normalizer(inputCol="weights", outputCol="terms")
    # Every step of the fit reads all vectors. Kept on disk, they take no memory that grows with the
    # table; by itself k-means would keep them in the executors' heaps.
    fitted_on = scale.transform(weigh.transform(worded.select("counts"))).select("terms").persist(StorageLevel.DISK_ONLY)
    # The row solver also takes tables with fewer different texts than topics.
    group = KMeans(k=topics, seed=seed, solver="row", featuresCol="terms", predictionCol="group").fit(fitted_on)
    fitted_on.unpersist()
    found = group.transform(scale.transform(weigh.transform(counted)))
    name = F.when(F.col("tokens") > 0, F.concat(F.lit("topic-"), F.col("group").cast("string"))).otherwise("topic-none")
    return found.withColumn("topic", name).drop("counts", "weights", "terms", "group")


def _over(name: str, value: Column) -> Column:
    """The sum of ``value`` over the row's category."""
    return F.sum(value).over(Window.partitionBy(name))


def raked_cells(cells: DataFrame, targets: Targets) -> DataFrame:
    """Adds ``weight``, the raked share, to a table of combinations with their ``tokens``.

    ``targets`` gives for each column either the shares wanted by category (scaled to
    sum 1 over those that occur; a category without one gets 0) or an exponent of the
    observed shares. An exponent of 1 keeps the shares that the targets before it lead to, so
    topics that occur in one language only grow and shrink with it. Targets that no weights can reach are approached until the
    error no longer falls, and a warning names the error that is left.
    """
    weight = F.col("weight")
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    tokens = total = cells.agg(F.sum("weight")).first()[0] or 1.0
    cells = cells.withColumn("weight", weight / F.lit(total))
    for name, target in targets.items():
        share = _over(name, weight)
        if isinstance(target, dict):
            known = F.create_map(*[F.lit(x) for k, v in target.items() for x in (k, float(v))])
            goal = F.coalesce(known[F.col(name)], F.lit(0.0))
        else:
            goal = share if target == 1 else F.pow(_over(name, F.col("tokens")) / F.lit(tokens), F.lit(float(target)))
        met = F.when(share > 0, weight * goal / share).otherwise(0.0)
        cells = cells.withColumns({f"goal_{name}": goal, "weight": met}).checkpoint()
        total = cells.agg(F.sum("weight")).first()[0] or 1.0  # the sum of all goals
        cells = cells.withColumns({f"goal_{name}": F.col(f"goal_{name}") / F.lit(total), "weight": weight / F.lit(total)})
    before = None
    for _ in range(ROUNDS):
        for _ in range(STEPS):
            for name in targets:
                now = _over(name, weight)
                cells = cells.withColumn("weight", F.when(now > 0, weight * F.col(f"goal_{name}") / now).otherwise(0.0))
            cells = cells.checkpoint()  # one plan for all steps would take much of the driver's time and memory
        off = [F.when(F.col(f"goal_{n}") > 0, F.abs(_over(n, weight) / F.col(f"goal_{n}") - 1)).otherwise(0.0) for n in targets]
        cells = cells.withColumn("off", F.greatest(*off, F.lit(0.0))).checkpoint()
        error = cells.agg(F.max("off")).first()[0] or 0.0
        cells = cells.drop("off")
        if error < TOLERANCE:
            break
        if before is not None and error > 0.9 * before:
            warnings.warn(f"no weights reach the target shares: a category is off by {error:.1%}", stacklevel=2)
            break
        before = error
    return cells.drop(*[f"goal_{n}" for n in targets])


def _full_rate(raked: DataFrame) -> float:
    """The rate of growth from which on a combination is kept whole: the highest one, but
    for combinations that together hold at most ``SPENT`` of the weight. Without that
    allowance a single stray document of a new source would thin out all others."""
    # Rates are gathered in steps of 1/16 octave: some thousand rows at most.
    steps = (raked.where("rate > 0").groupBy(F.ceil(F.log2("rate") * 16).alias("step"))
             .agg(F.sum("weight").alias("weight"), F.max("rate").alias("rate")))
    held = F.sum("weight").over(Window.orderBy(F.desc("step")))
    return steps.withColumn("held", held).where(F.col("held") > SPENT).agg(F.max("rate")).first()[0] or 1.0


def sampling_rates(docs: DataFrame, targets: Targets = TEMPERED, tokens: Column | None = None,
                   topic: Column | None = None, topics: int = TOPICS, seed: int = SEED,
                   columns: list[str] | None = None) -> DataFrame:
    """``docs``, or its ``columns`` alone, with ``tokens``, ``topic``, ``probability`` and ``sampled`` for every row.

    The combinations that must grow most are kept whole (probability 1), all others in
    proportion, so the sampled tokens have the target shares, to within ``SPENT``. The draw is a hash of
    ``doc_id`` and ``seed``: a rerun, or a repeated id, is decided alike. Null categories
    form one of their own. Documents without tokens carry no weight and are all kept where
    their combination is unknown. Tokens are the text's words unless ``tokens`` is given.
    Columns of ``docs`` with the names added here are replaced; :func:`sampled_documents`
    keeps them. Returned columns are stored on the way, so leave out long ones that are not needed, such
    as ``text``. An empty table gives an empty result.
    """
    added = ["tokens", "topic", "probability", "sampled"]
    kept = {f"column_{i}": c for i, c in enumerate(docs.columns if columns is None else columns) if c.lower() not in added}
    rated = _rated(docs, kept, targets, tokens, topic, topics, seed)
    return rated.select(*[F.col(n).alias(c) for n, c in kept.items()], *added)


def sampled_documents(docs: DataFrame, targets: Targets = TEMPERED, topics: int = TOPICS, seed: int = SEED) -> DataFrame:
    """The sampled rows of ``docs``, with its columns alone; see :func:`sampling_rates`."""
    kept = {f"column_{i}": c for i, c in enumerate(docs.columns)}
    rated = _rated(docs, kept, targets, None, None, topics, seed)
    return rated.where("sampled").select(*[F.col(n).alias(c) for n, c in kept.items()])


def _rated(docs: DataFrame, kept: dict[str, str], targets: Targets, tokens: Column | None, topic: Column | None,
           topics: int, seed: int) -> DataFrame:
    """The columns of ``docs`` under the names of ``kept``, so that none of them clashes with
    the columns that are added."""
    folder = new_run_dir(docs.sparkSession, "mixing")
    quoted = {n: F.col("`" + c.replace("`", "``") + "`") for n, c in kept.items()}
    found = text_words(F.col("text").cast("string"))
    # A null category is one of its own, named by the empty string.
    categories = [F.coalesce(F.col(n).cast("string"), F.lit("")).alias(f"of_{n}") for n in targets if n != "topic"]
    rows = docs.select(*[c.alias(n) for n, c in quoted.items()], F.col("doc_id").alias("id"), *categories, found.alias("words"),
                       *([] if tokens is None else [tokens.alias("tokens")]), *([] if topic is None else [topic.alias("topic")]))
    counted = F.size("words") if tokens is None else F.coalesce("tokens", F.lit(0))
    rows = rows.withColumn("tokens", counted.cast("long"))
    if topic is None:  # stored, so that words are taken from each text once
        count = HashingTF(numFeatures=TERMS, inputCol="words", outputCol="counts")
        count.transform(rows).drop("words").write.parquet(f"{folder}/counted")
        rows = topic_of(docs.sparkSession.read.parquet(f"{folder}/counted"), topics, seed)
    rows = rows.withColumn("of_topic", F.coalesce("topic", F.lit("")))
    names = [f"of_{n}" for n in targets]
    cells = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")).where("tokens > 0").checkpoint()
    # A table has a known size, so the planner can send it to all tasks if it is small.
    raked = raked_cells(cells, {f"of_{n}": t for n, t in targets.items()})
    raked.withColumn("rate", F.col("weight") / F.col("tokens")).write.parquet(f"{folder}/cells")
    raked = docs.sparkSession.read.parquet(f"{folder}/cells")
    chance = F.least(F.col("rate") / F.lit(_full_rate(raked)), F.lit(1.0))
    draw = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (rows.join(raked.select(*names, chance.alias("chance")), names, "left")
            .withColumn("probability", F.coalesce("chance", F.lit(1.0))).withColumn("sampled", draw < F.col("probability")))
