"""Secrets in texts, told apart from widely copied examples by who else has them.

Candidates are found by pattern in every text. How many owners and how many different
texts hold the same value is then counted over the whole corpus: a value in tutorials
and templates of many owners is an example, one that few owners have looks live.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from supply_metrics.llm.storing import stored, table


def mixed(value: str) -> bool:
    """Has capitals, small letters and at least three digits, as random keys do and words don't."""
    return value != value.lower() and value != value.upper() and sum(c.isdigit() for c in value) >= 3


class Kind(NamedTuple):
    name: str
    pattern: re.Pattern[str]
    group: int
    shortest: int
    #: Always reported; the others only if their value looks live.
    always: bool = True
    test: Callable[[str], bool] = bool


#: In order of precedence where two start at one place. Letters are ASCII in either case only where marked.
KINDS = [
    Kind("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    Kind("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    Kind("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
    Kind("private_key", re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[^-]+-----END [A-Z ]{0,40}PRIVATE KEY-----"), 0, 64, False),
    Kind("signed_token", re.compile(r"\beyJ[\w-]+\.[\w-]+\.[\w-]+", re.A), 0, 40, False),
    Kind("vendor_key", re.compile(r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]+", re.A), 0, 20, False),
    Kind("opaque", re.compile(r"(?<![\w/+-])[\w-]{24,}(?![\w/+-])", re.A), 0, 24, False, mixed),
]


def find_candidates(text: str) -> list[tuple[int, int, int, int]]:
    """(start, number of the kind, end, hash of the value) in order; what overlaps an earlier kind is left out
    unless it is always reported."""
    found: list[tuple[int, int, int, int]] = []
    taken: bytearray | None = None
    for k, kind in enumerate(KINDS):
        for m in kind.pattern.finditer(text):
            value = m[kind.group]
            if len(value) < kind.shortest or not kind.test(value):
                continue
            if not kind.always and taken is None:
                taken = bytearray(len(text))
                for start, _, end, _ in found:
                    taken[start:end] = b"\1" * (end - start)
            if kind.always or not any(taken[m.start():m.end()]):
                if taken is not None:
                    taken[m.start():m.end()] = b"\1" * (m.end() - m.start())
                found.append((m.start(), k, m.end(), xxh64_intdigest(value.encode()) - (1 << 63)))
    return sorted(found)


SPANS = "array<struct<start:int,kind:int,end:int,value:long>>"


def scan(docs: DataFrame, owner: str) -> DataFrame:
    """Each row's candidates and its base columns, without its text. ``row`` tells repeated rows apart."""
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.int64())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_candidates(t.as_py() or "") for t in batch.column(4)]
            base = [[f for f in spans if KINDS[f[1]].always] for spans in found]
            counts = [pa.array([sum(f[1] == k for f in b) for b in base], pa.int64()) for k in range(3)]
            digests = pa.array([hashlib.sha256(",".join(f"{KINDS[k].name}:{s}:{e}" for s, k, e, _ in b).encode()).hexdigest() for b in base])
            spans = pa.array([[dict(zip(("start", "kind", "end", "value"), f)) for f in spans] for spans in found], pa.list_(span))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *counts, digests, spans],
                                             ["row", "doc_id", "owner", "content", "n_assign", "n_access", "n_hex", "base_sha256", "found"])

    text = F.col("text").cast("string")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.xxhash64(text).alias("content"), text.alias("text"))
    return stored(rows.mapInArrow(compute, "row long, doc_id long, owner string, content long, "
                                  f"n_assign long, n_access long, n_hex long, base_sha256 string, found {SPANS}"), "secret-candidates")


def ownership(candidates: DataFrame) -> DataFrame:
    """``value``, ``owners``, ``contents``: how many owners and how many different texts hold each value."""
    values = candidates.select("owner", "content", F.explode(F.array_distinct("found.value")).alias("value"))
    holders = values.select("value", F.explode(F.array(
        F.struct(F.lit(True).alias("is_owner"), F.xxhash64("owner").alias("holder")),
        F.struct(F.lit(False).alias("is_owner"), F.col("content").alias("holder")))).alias("h")).select("value", "h.*").distinct()
    return holders.groupBy("value").agg(F.count_if("is_owner").alias("owners"), F.count_if(~F.col("is_owner")).alias("contents"))


def find_secrets(docs: DataFrame, owner: str = "source", most_owners: int = 2) -> DataFrame:
    """One row per row of ``docs``: its secrets, and which of them look live.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive), comma-joined: all of the
    kinds assign, access and hex, and of the other kinds those that look live. A value looks
    live if at most ``most_owners`` owners have it, or if only one text does, however often
    that text is copied. ``live`` has the same spans as structs, without examples. Also
    returned: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of the spans
    of these three kinds), ``n_examples`` and ``content`` (a hash of the text). NULL texts count as empty, a NULL owner as one
    owner. Repeated rows are each reported.
    """
    rows = scan(docs, owner)
    some = rows.where(F.size("found") > 0)
    known = some.select("row", F.explode("found").alias("f")).select("row", "f.*").join(ownership(some), "value", "left")
    live = (F.col("owners") <= most_owners) | (F.col("contents") == 1)
    judged = known.select("row", F.struct("start", "kind", "end", live.alias("live")).alias("s")).groupBy("row").agg(F.sort_array(F.collect_list("s")).alias("judged"))
    names = F.array(*(F.lit(k.name) for k in KINDS))
    always = F.array(*(F.lit(k.always) for k in KINDS))

    def written(s: Column) -> Column:
        return F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])

    judged_or_none = F.coalesce("judged", F.expr("array()").cast("array<struct<start:int,kind:int,end:int,live:boolean>>"))
    return rows.join(judged, "row", "left").withColumn("judged", judged_or_none).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
        F.array_join(F.transform(F.filter("judged", lambda s: s["live"] | F.get(always, s["kind"])), written), ",").alias("spans"),
        F.filter("judged", lambda s: s["live"]).alias("live"),
        F.size(F.filter("judged", lambda s: ~s["live"])).alias("n_examples"), "content",
    )


def mask_secrets(docs: DataFrame, owner: str = "source", most_owners: int = 2, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each live-looking secret of its text replaced by ``mask``; examples stay.

    Secrets that overlap get one mask. Columns and rows stay as they are, but for ``n_chars``, if there is one, which follows the
    text. Repeated rows, and different texts that share an id or have none, are each masked.
    """
    # Overlapping spans become one. Masking goes from the last to the first, so that earlier positions stay valid.
    apart = F.expr("""reverse(aggregate(live, cast(array() AS array<struct<start:int,end:int>>), (seen, s) ->
        if(coalesce(s.start < try_element_at(seen, -1).end, false),
           concat(slice(seen, 1, size(seen) - 1), array(struct(element_at(seen, -1).start, greatest(element_at(seen, -1).end, s.end) AS end))),
           concat(seen, array(struct(s.start, s.end))))))""")
    secrets = find_secrets(docs, owner, most_owners).where(F.size("live") > 0).select(
        F.col("doc_id").alias("masked_id"), F.col("content").alias("masked_content"), apart.alias("masked_spans")).dropDuplicates(["masked_id", "masked_content"])
    masked = F.aggregate("masked_spans", F.col("text"), lambda text, s: F.overlay(text, F.lit(mask), s["start"] + 1, s["end"] - s["start"]))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("masked_id")) & (F.xxhash64(F.col("text").cast("string")) == F.col("masked_content"))
    out = docs.join(secrets, same, "left").withColumn("text", F.when(F.col("masked_spans").isNull(), F.col("text")).otherwise(masked))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("masked_spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold secrets, where, and which of them look live?"""
    return find_secrets(table(spark, folder, "documents"))
