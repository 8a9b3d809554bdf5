"""Mixing sources to target weights by iterative proportional fitting.

Documents are first summed up to cells of equal source, language and topic. Raking scales the
cells' weights to one target share of tokens after the other until all hold, and documents are
then sampled with a probability in proportion to their cell's weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Targets are the present shares to this power, so that large groups give way to small ones.
TEMPERATURE = 0.7
#: Share of all tokens that the sample keeps.
KEEP = 0.7
TOLERANCE = 0.001
TOPICS = 8


def token_estimate(text: Column) -> Column:
    """Words of a text by its spaces and line breaks; 1 for null and empty texts."""
    return F.coalesce(1 + F.length(text) - F.length(F.translate(text, " \n", "")), F.lit(1))


def vocabulary_topic(text: Column, topics: int = TOPICS) -> Column:
    """A topic from 0 to topics - 1: texts that share long words tend to share the word of lowest
    hash. Texts without long words are of topic 0. Stands in where no topic column exists."""
    lowest = F.array_min(F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}{9,}"), F.lit(0)), lambda w: F.xxhash64(w)))
    return F.coalesce(F.pmod(lowest, F.lit(topics)), F.lit(0)).cast("int")


def tempered(cells: DataFrame, by: str, temperature: float = TEMPERATURE) -> DataFrame:
    """(by, share): target shares of one column's values from their present tokens."""
    powers = cells.groupBy(by).agg(F.pow(F.sum("tokens"), F.lit(temperature)).alias("power")).where("power > 0")
    return powers.select(by, (F.col("power") / F.lit(powers.agg(F.sum("power")).first()[0] or 1.0)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE, most: float = float("inf")) -> DataFrame:
    """``cells`` (columns of ``targets`` and tokens) with the ``weight``, at most ``most``, that brings
    each column's tokens to its target shares (value, share), within ``tolerance`` for the last but one.

    What a cell at its greatest weight can't give, the others of its group make up for. Targets that
    contradict each other, or ask for more than there is, never all hold: raking stops once weights
    change by less than ``tolerance``. Values without a target get weight 0; nulls are a value of their
    own."""
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    for by, target in targets.items():
        wanted = target.select(F.col(by).alias("_value"), (F.col("share") * total).alias(f"_{by}"))
        cells = cells.join(wanted, F.col(by).eqNullSafe(F.col("_value")), "left").drop("_value")
    cells = cells.na.fill(0.0, [f"_{by}" for by in targets]).withColumn("weight", F.lit(1.0)).checkpoint()
    tokens, full = F.col("weight") * F.col("tokens"), F.col("weight") >= most
    change = 1.0
    while change > tolerance:
        new = cells.withColumn("_before", F.col("weight"))
        for by in targets:
            group = Window.partitionBy(by)
            new = new.withColumn("_now", F.sum(tokens).over(group)).withColumn(
                "_full", F.coalesce(F.sum(F.when(full, tokens)).over(group), F.lit(0.0)))
            wanted = F.col(f"_{by}")
            less = F.when(F.col("_now") > 0, wanted / F.col("_now")).otherwise(0.0)
            more = F.when(full | (F.col("_now") <= F.col("_full")), 1.0).otherwise(
                (wanted - F.col("_full")) / (F.col("_now") - F.col("_full")))
            factor = F.when(wanted <= F.col("_now"), less).otherwise(more)
            new = new.withColumn("weight", F.least(F.lit(most), F.col("weight") * factor)).drop("_now", "_full")
        new = new.checkpoint()
        change = new.select(F.max(F.abs(F.col("weight") - F.col("_before")) / F.greatest("_before", F.lit(1e-9)))).first()[0] or 0
        cells = new.drop("_before")
    return cells.drop(*(f"_{by}" for by in targets))


def mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", lang_col: str = "lang", topic_col: str | None = None,
        keep: float = KEEP, seed: int = 0) -> DataFrame:
    """A sample of ``docs``, with the same columns and ``weight`` and ``probability`` (replaced if
    present), whose tokens follow the target shares of source, language and topic.

    ``targets`` maps source, lang and topic to (value, share) tables; missing ones are tempered
    from the present shares. A document stays if a hash of its id and the seed is below its
    probability, so repeated rows go together. Null sources and languages are groups of their
    own; documents without text count as one token."""
    topic = F.col(topic_col) if topic_col else vocabulary_topic(F.col(text_col))
    of = {"source": F.col(source_col), "lang": F.col(lang_col), "topic": topic}
    own = [c for c in docs.columns if c not in ("weight", "probability")]
    named = docs.select(F.struct(*own).alias("row"), F.struct(*(c.alias(n) for n, c in of.items())).alias("cell"),
                        F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 53)).alias("draw"))
    cells = (docs.groupBy(*(c.alias(n) for n, c in of.items())).agg(F.sum(token_estimate(F.col(text_col))).alias("tokens"))
             .checkpoint())
    targets = {by: (targets or {}).get(by) or tempered(cells, by) for by in of}
    chances = (rake(cells, targets, most=1 / keep)
               .select(F.struct(*of).alias("key"), "weight", (F.col("weight") * keep).alias("probability")).checkpoint())
    return (named.join(chances, F.col("cell") == F.col("key"))
            .where(F.col("draw") / float(1 << 53) < F.col("probability")).select("row.*", "weight", "probability"))
