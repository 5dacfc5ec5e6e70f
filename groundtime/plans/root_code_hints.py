"""Root codes suggested for events that reviewers haven't coded yet."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.functions.text import clean_key, html_to_text
from groundtime.session import materialize

SUGGESTIONS = 3
#: Texts whose words are evidence, and columns whose whole value is.
EVIDENCE_TEXTS = ("header", "event_description", "action_description")
EVIDENCE_VALUES = ("chapter", "component_part", "maintenance_message")
#: Ties between a sign and a code that may hold by chance alone, over all signs and codes.
_FALSE_TIES = 0.01


def _signs(events: DataFrame) -> DataFrame:
    """Each event's distinct words and column values, one row each."""
    text = html_to_text(F.concat_ws(" ", *EVIDENCE_TEXTS))
    words = F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)), F.lower)
    values = F.array_compact(F.array(*(F.concat(F.lit(f"{c}="), clean_key(F.col(c))) for c in EVIDENCE_VALUES)))
    return events.select("id", F.explode(F.array_distinct(F.concat(words, values))).alias("sign"))


def _ties(signs: DataFrame, coded: DataFrame, codes: DataFrame, total: int) -> DataFrame:
    """Signs that go with a code far more often than chance would have it: sign, code_id, probability."""
    taught = signs.join(coded.select("id").distinct(), "id", "left_semi")
    seen = taught.groupBy("sign").agg(F.count(F.lit(1)).alias("n"))
    pairs = taught.join(coded, "id").groupBy("sign", "code_id").agg(F.count(F.lit(1)).alias("both"))
    pairs = materialize(pairs.join(seen, "sign").join(codes, "code_id"), "sign-codes")
    share, usual = F.col("both") / F.col("n"), F.col("events") / F.lit(total)
    others = F.when((share < 1) & (usual < 1), (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    # Bounds the chance of so large a share if sign and code had no tie.
    evidence = F.col("n") * (share * F.log(share / usual) + others)
    kept = pairs.where((share > usual) & (evidence > math.log(max(1, pairs.count()) / _FALSE_TIES)))
    return kept.select("sign", "code_id", ((F.col("both") + usual) / (F.col("n") + 1)).alias("probability"))


def suggest_root_codes(events: DataFrame, links: DataFrame, root_codes: DataFrame) -> DataFrame:
    """The most probable root codes of each event without one, learned from all coded events.

    A code's probability is its share of the coded events, or its share of those
    with a sign that the event bears (a word or a column's value) where that sign
    is tied to the code beyond chance; the highest counts. So an event without
    telling signs gets the codes used most. Equal ones go by code id.
    """
    names = root_codes.select(F.col("id").alias("code_id"), F.col("name").alias("root_code_name")).dropDuplicates(["code_id"])
    linked = links.where("relation = 'root_code'").select(F.col("event_id").alias("id"), "code_id").distinct()
    coded = linked.join(names, "code_id", "left_semi").join(events, "id", "left_semi")
    coded = materialize(coded.select("id", "code_id"), "coded-events")
    total = coded.select("id").distinct().count()
    codes = coded.groupBy("code_id").agg(F.count(F.lit(1)).alias("events"))
    usual = codes.orderBy(F.desc("events"), "code_id").limit(SUGGESTIONS).collect()

    signs = _signs(events)
    unknown = events.select("id").distinct().join(coded, "id", "left_anti")
    candidate = lambda code, probability: F.struct((-probability).alias("less"), code.alias("code_id"))
    common = [candidate(F.lit(r.code_id), F.lit(r.events / total)) for r in usual]
    none = F.array().cast("array<struct<less: double, code_id: string>>")
    tied = signs.join(_ties(signs, coded, codes, total), "sign").groupBy("id", "code_id").agg(F.max("probability").alias("probability"))
    tied = tied.groupBy("id").agg(F.collect_list(candidate(F.col("code_id"), F.col("probability"))).alias("tied"))
    rows = unknown.join(tied, "id", "left").withColumn("tied", F.coalesce("tied", none))
    untied = F.filter(F.array(*common) if common else none, lambda c: ~F.array_contains(F.col("tied.code_id"), c["code_id"]))
    best = F.slice(F.array_sort(F.concat("tied", untied)), 1, SUGGESTIONS)
    ranked = rows.select(F.col("id").alias("event_id"), F.posexplode(best).alias("place", "code"))
    ranked = ranked.select("event_id", (F.col("place") + 1).alias("rank"), "code.code_id", (-F.col("code.less")).alias("probability"))
    return ranked.join(names, "code_id").select("event_id", "rank", "code_id", "root_code_name", "probability")
