"""Finding texts that are a few keystrokes apart, without comparing all with all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Length of the character runs by which candidates are found.
GRAM = 2


def close_texts(df: DataFrame, block: list[str], node: str, text: str, most: int = 3) -> DataFrame:
    """Return links (a, b) between the nodes of a block whose texts are at most ``most`` edits apart.

    An edit inserts, deletes or replaces one character. Each text is cut into
    overlapping pairs of characters, numbered where a pair repeats. One edit
    touches two of them, so of a text's 2 * ``most`` + 1 rarest pairs, in an order
    that is the same for the whole block, a text within reach has at least one in
    common. Only such texts are compared. Texts too short to have that many pairs
    are compared with each other besides.
    """
    needed = GRAM * most + 1
    texts = df.select(*block, F.col(node).alias("node"), F.col(text).alias("text")).distinct()
    # Most texts are alone in their block and need no pairs of characters.
    texts = texts.join(texts.groupBy(*block).agg(F.count("*").alias("n")).where("n > 1").select(*block), block, "left_semi")
    cut = F.transform(F.sequence(F.lit(1), F.length("text") - 1), lambda i: F.substr("text", i, F.lit(GRAM)))
    texts = texts.withColumn("grams", F.when(F.length("text") >= GRAM, cut).otherwise(F.array().cast("array<string>")))
    grams = texts.select(*block, "node", "text", F.posexplode("grams").alias("at", "gram"))
    again = F.row_number().over(Window.partitionBy("node", *block, "gram").orderBy("at"))
    grams = grams.select(*block, "node", "text", F.concat("gram", again.cast("string")).alias("gram"))
    holders = grams.groupBy(*block, "gram").agg(F.count("*").alias("holders"))
    order = Window.partitionBy("node", *block).orderBy("holders", "gram")
    # A pair that one text alone has finds no partner, but it counts among the rarest.
    keys = grams.join(holders, [*block, "gram"]).withColumn("place", F.row_number().over(order)).where(
        (F.col("place") <= needed) & (F.col("holders") > 1)).select(*block, "gram", "node", "text")
    short = texts.where(F.size("grams") < needed).select(*block, F.lit("").alias("gram"), "node", "text")
    keys = keys.union(short)
    others = keys.withColumnsRenamed({"node": "b", "text": "other"})
    near = (F.col("node") < F.col("b")) & (F.abs(F.length("text") - F.length("other")) <= most)
    pairs = keys.join(others, [*block, "gram"]).where(near).select(F.col("node").alias("a"), "b", "text", "other").distinct()
    return pairs.where(F.levenshtein("text", "other", most) >= 0).select("a", "b")
