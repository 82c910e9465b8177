"""Licence notices in texts, found by comparing passages with templates.

A passage is any run of words: a line, a few lines, or part of a sentence. Passages and
templates are compared by the Dice coefficient of their sets of word pairs. The passage that
is most like a template begins and ends with a pair of the template, so only the places of
such pairs are looked at.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.llm.license_wordings import TEMPLATES
from clickrank.llm.staging import staged

MIN_DICE = 0.8

#: Words that tell nothing about a text.
COMMON = frozenset("a all and any are as at be by for from if in is it its may no nor not of on or that the this to under use with you your".split())
#: A word with the marks before it and those that close it.
_PIECE = r"[^\p{L}\p{N}]*[\p{L}\p{N}]+[^\p{L}\p{N}\s]*"


def _template_pairs(wording: str) -> list[str]:
    """The distinct pairs of neighbouring words."""
    words = re.findall(r"[^\W_]+", wording.lower())
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def _telling_words(templates: list[list[str]], ratio: float) -> list[str]:
    """Words of which every passage like a template has at least one.

    Such a passage has the share ``ratio`` of the template's pairs at least, so words that are
    in more than the rest of the pairs can't all be missing. Words that any text has are taken
    only if the others don't suffice.
    """
    chosen: set[str] = set()
    for pairs in templates:
        left = {pair: pair.split() for pair in pairs}
        while left and len(pairs) - len(left) <= (1 - ratio) * len(pairs) + 1e-9:
            counts = Counter(word for pair in left.values() for word in set(pair))
            word = max(counts, key=lambda w: (w in chosen, w not in COMMON and not w.isdigit(), counts[w], len(w), w))
            chosen.add(word)
            left = {pair: words for pair, words in left.items() if word not in words}
    return sorted(chosen)


def _pairs(pieces: Column) -> Column:
    """Each pair of neighbouring words, in lower case."""
    words = F.transform(pieces, lambda piece: F.regexp_replace(F.lower(piece), r"[^\p{L}\p{N}]+", ""))
    last = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, last), F.slice(words, 2, last), lambda a, b: F.concat_ws(" ", a, b))


def license_notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """Passages that match a licence template: ``doc_id``, ``passage``, ``license``, ``dice``, ``notice``.

    ``passage`` is the line, counted from 1, in which the passage begins, and ``notice`` its
    text. A passage has at most ``(2 - min_dice) / min_dice`` times the template's words, as a
    longer one can't be alike. Of passages that share more than half of the shorter one, only
    the best is returned. Null and empty texts have no notices, a null ``doc_id`` is returned
    as it is, and a repeated row repeats its notices.
    """
    spark = docs.sparkSession
    ratio = min_dice / (2 - min_dice)
    wordings = [(n, name, _template_pairs(text), len(text.split())) for n, (name, text) in enumerate(templates)]
    known = spark.createDataFrame([w for w in wordings if w[2]], "template int, license string, pairs array<string>, words int")
    telling = "|".join(map(re.escape, _telling_words([w[2] for w in wordings], ratio)))
    telling = f"(?<![a-z0-9])(?:{telling})(?![a-z0-9])"
    texts = docs.where(F.lower("text").rlike(telling)).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    texts = staged(texts, "license-texts").withColumn("pieces", F.regexp_extract_all("text", F.lit(_PIECE), F.lit(0)))

    places = texts.select("row", F.posexplode(_pairs(F.col("pieces"))).alias("at", "pair"))
    wanted = known.select("template", F.size("pairs").alias("size"), F.explode("pairs").alias("pair"))
    # Places are measured in longest passages of the template, so that one window frame fits all templates.
    longest = F.floor(F.greatest(F.col("size"), F.col("words")) / ratio) + 0.5
    wanted = wanted.join(known.select("template", "words"), "template").select("template", "size", "pair", longest.alias("longest"))
    hits = places.join(F.broadcast(wanted), "pair").withColumn("place", F.col("at") / F.col("longest"))
    hits = hits.withColumn("hit", F.row_number().over(Window.partitionBy("row", "template").orderBy("place")))
    # Dice is high enough if 2 * common - min_dice * length is; for each end, the start with the lowest level makes it largest.
    level = f"struct(2 * hit - {min_dice}D * at AS level, -at AS minus_at, hit)"
    begin = F.expr(f"min({level}) OVER (PARTITION BY row, template ORDER BY place RANGE BETWEEN 1.0D PRECEDING AND CURRENT ROW)")
    likely = hits.withColumn("begin", begin).select(
        "row",
        "template",
        (-F.col("begin.minus_at")).alias("first"),
        "at",
        (2 * (F.col("hit") - F.col("begin.hit") + 1) / (F.col("at") + F.col("begin.minus_at") + 1 + F.col("size"))).alias("dice"),
    )
    likely = likely.where(F.col("dice") >= min_dice - 1e-9).groupBy("row", "template", "first").agg(F.max_by("at", F.struct("dice", "at")).alias("last"))
    likely = likely.join(F.broadcast(known), "template").groupBy("row").agg(
        F.collect_list(F.struct("license", "pairs", "first", "last")).alias("likely")
    )

    def rated(passage: Column, pairs: Column) -> Column:
        length = passage["last"] - passage["first"] + 1
        own = F.array_distinct(F.slice(pairs, passage["first"] + 1, length))
        dice = 2 * F.size(F.array_intersect(own, passage["pairs"])) / (F.size(own) + F.size(passage["pairs"]))
        return F.struct(
            (-dice).alias("minus_dice"), (-length).alias("minus_length"), *(passage[c].alias(c) for c in ("license", "first", "last"))
        )

    def overlap(a: Column, b: Column) -> Column:
        shared = F.least(a["last"], b["last"]) - F.greatest(a["first"], b["first"]) + 1
        return 2 * shared > -F.greatest(a["minus_length"], b["minus_length"])

    def best(passages: Column) -> Column:
        return F.aggregate(
            passages,
            F.filter(passages, lambda _: F.lit(False)),
            lambda taken, p: F.when(F.exists(taken, lambda t: overlap(t, p)), taken).otherwise(F.concat(taken, F.array(p))),
        )

    found = texts.join(likely, "row").select(
        "doc_id", "pieces", F.transform(F.array(_pairs(F.col("pieces"))), lambda pairs: F.transform("likely", lambda p: rated(p, pairs)))[0].alias("rated")
    )
    found = found.withColumn("rated", F.array_sort(F.filter("rated", lambda p: p["minus_dice"] <= -min_dice)))
    found = found.select("doc_id", "pieces", F.explode(best(F.col("rated"))).alias("best"))
    before = F.array_join(F.slice("pieces", 1, F.col("best.first") + 1), "")
    notice = F.array_join(F.slice("pieces", F.col("best.first") + 1, F.col("best.last") - F.col("best.first") + 2), "")
    return found.select(
        "doc_id",
        (F.length(before) - F.length(F.replace(before, F.lit("\n"))) + 1).alias("passage"),
        "best.license",
        (-F.col("best.minus_dice")).alias("dice"),
        F.regexp_replace(notice, r"^[^\p{L}\p{N}]+", "").alias("notice"),
    )
