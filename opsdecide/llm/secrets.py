"""Secret scan with corpus-wide ownership of every candidate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsdecide.session import materialize

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)"""
            r"""([A-Za-z0-9+/_.=-]+)""")
# kind, pattern, group that holds the credential, least length of that group
PATTERNS = (
    ("assign", ASSIGNED, 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("opaque", r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{20})(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]+", 0, 20),
)
BASE_KINDS = ("assign", "access", "hex")
SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _spans(text: Column, hits: Column, rank: int) -> Column:
    """Places of the matches: the texts between them, as ``split`` returns them, give the offsets."""
    kind, pattern, group, least = PATTERNS[rank]
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(state, pair):
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        credential = F.regexp_extract(pair["hit"], pattern, group) if group else pair["hit"]
        one = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                       F.sha2(credential, 256).alias("value"))
        found = F.when(F.length(credential) >= least, F.concat(state["found"], F.array(one)))
        return F.struct(end.alias("at"), found.otherwise(state["found"]).alias("found"))

    pairs = F.arrays_zip(F.slice(F.split(text, pattern), 1, F.size(hits)).alias("gap"), hits.alias("hit"))
    return F.when(F.size(hits) > 0, F.aggregate(pairs, start, step)["found"]).otherwise(F.array().cast(SPAN))


def find_secrets(docs: DataFrame, max_owners: int = 2, max_documents: int = 10, id_col: str = "doc_id",
                 text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """Every credential-like span of every document, with how widely its value is spread.

    Returns ``doc_id, spans``: per document an array of ``start, rank, kind, end, value, documents, owners,
    live`` in order of start, then kind.  Offsets count code points, ``end`` is exclusive, and ``value`` is
    the SHA-256 of the credential, which itself is never stored.  A value seen in at most ``max_documents``
    documents of at most ``max_owners`` owners looks live; a more widely copied one is an example.  Long mixed
    tokens without a keyword (``opaque``) are reported only if they look live and touch no other span.

    NULL and empty texts have no spans; a NULL owner counts as one owner.  Repeated rows are reported
    each; rows that share an id count as one document, those without an id as one each.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(owner_col), F.lit("")).alias("owner"),
                       text.alias("text"))
    rows = rows.withColumns({f"hits{i}": F.regexp_extract_all("text", F.lit(f"({p})"), F.lit(1))
                             for i, (_, p, _, _) in enumerate(PATTERNS)})
    base = F.concat(*[_spans(F.col("text"), F.col(f"hits{i}"), i) for i in range(len(BASE_KINDS))])
    rows = rows.select("doc_id", "owner", F.monotonically_increasing_id().alias("row"), F.array_sort(base).alias("base"),
                       _spans(F.col("text"), F.col("hits3"), 3).alias("extra"))
    apart = F.filter("extra", lambda e: ~F.exists("base", lambda b: (b["start"] < e["end"]) & (e["start"] < b["end"])))
    rows = materialize(rows.select("doc_id", "owner", "row", F.concat("base", apart).alias("found")), "secrets")

    document = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.col("row")).alias("unnamed"))
    spans = rows.select("row", "owner", document.alias("document"), F.explode("found").alias("span"))
    # Distinct values are grouped first and counted after, so that a common value never meets in one task.
    spread = spans.groupBy(F.col("span.value").alias("value")).agg(
        F.count_distinct("document").alias("documents"), F.count_distinct("owner").alias("owners"))
    live = (F.col("owners") <= max_owners) & (F.col("documents") <= max_documents)
    judged = (spans.select("row", "span.*").join(spread, "value").where(live | (F.col("kind") != "opaque"))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "start", "rank", "kind", "end", "value", "documents", "owners", live.alias("live")))).alias("spans")))
    none = F.array().cast(judged.schema["spans"].dataType)
    return rows.join(judged, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
