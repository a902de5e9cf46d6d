"""Secrets in texts, told apart by who has them.

Patterns alone can't tell a leaked credential from one that manuals and tutorials repeat.  So
the hashes of all candidate values are counted over the corpus by distinct owner and
repository: a value that many owners have is a copied example, one that stays with few and
isn't a mere placeholder is taken for live.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.llm.columns import free_name
from footfall.session import checkpoint_dir

EXAMPLE_OWNERS = 5
MASK = "[secret]"

_LETTERS = re.I | re.A
#: Kind, strings of which one must occur (lower case), pattern, group that holds the value, its least length.
BASE = [
    ("assign", (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key"),
     re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _LETTERS), 2, 8),
    ("access", (b"akia",), re.compile(rb"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", (b"0" * 32,), re.compile(rb"[0-9a-f]{32,}"), 0, 32),
]
#: Credentials with a format of their own; they count only where they look live.
FURTHER = [
    ("github", (b"ghp_", b"gho_", b"ghu_", b"ghs_", b"ghr_"), re.compile(rb"gh[opusr]_[A-Za-z0-9]+"), 0, 40),
    ("slack", (b"xox",), re.compile(rb"xox[abprs]-[A-Za-z0-9-]+"), 0, 20),
    ("jwt", (b"eyj",), re.compile(rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 40),
    ("stripe", (b"_live_",), re.compile(rb"[rs]k_live_[A-Za-z0-9]+"), 0, 24),
]
BASE_KINDS = [kind for kind, *_ in BASE]
#: Words of which placeholders are made, as in your_api_key_here.
PLACEHOLDER_WORDS = set(b"""a an the my your our some this that is goes here change changeme me replace insert enter add put with example sample dummy fake
    test placeholder todo none null nil undefined true false redacted removed hidden masked empty default value string user username name password passwd
    pass secret token api apikey key access auth client foo bar baz""".split())
#: Words that make a long hexadecimal number a credential if they stand shortly before it; others are checksums and commits.
_CREDENTIAL = re.compile(rb"(?:password|passwd|secret|token|api[ _-]?key|private[ _-]?key|access[ _-]?key|credential|auth|bearer)[^\r\n]{0,24}\Z", _LETTERS)
CREDENTIAL_WITHIN = 48
#: Code that says where a value is kept instead of the value.
_REFERENCE = re.compile(rb"(?:os|process|env|self|this|config|settings|request|req|args|options|params)\.[A-Za-z_.]+")
_WORD = re.compile(rb"[A-Z]?[a-z]+|[A-Z]+")
_HEX_AS_ZERO = bytes(48 if chr(c) in "0123456789abcdef" else 32 for c in range(256))
_SPANS = "array<struct<kind:string,start:bigint,end:bigint,value_start:bigint,value:bigint,plausible:boolean>>"


def find(text: str | None) -> list[tuple]:
    """All candidates of a text by start, then kind: kind, start, end, start of the value, its hash, whether it may be real.

    Positions count code points and ends are exclusive.
    """
    # one byte a code point keeps positions; no pattern matches what '?' stands in for
    raw = (text or "").encode("latin-1", "replace")
    lower, found = raw.lower(), []
    for rank, (kind, hints, pattern, group, least) in enumerate(chain(BASE, FURTHER)):
        where = raw.translate(_HEX_AS_ZERO) if kind == "hex" else lower
        if any(h in where for h in hints):
            for m in pattern.finditer(raw):
                value = m[group]
                if len(value) >= least:
                    found.append((m.start(), rank, (kind, m.start(), m.end(), m.start(group), xxhash.xxh64_intdigest(value) - (1 << 63), is_plausible(kind, value, raw[max(0, m.start() - CREDENTIAL_WITHIN):m.start()]))))
    return [span for *_, span in sorted(found)]


def is_plausible(kind: str, value: bytes, before: bytes = b"") -> bool:
    """Whether a value may be a real secret, as far as it and the text right before it show.

    Hexadecimal numbers must look generated and be called a credential.  Passwords needn't, and keys with a format of their
    own have proved enough by it; of these only placeholders are ruled out.
    """
    if kind == "hex":
        return bool(_CREDENTIAL.search(before)) and len(set(value)) >= 8 and any(48 <= c < 58 for c in value) and any(c >= 65 for c in value)
    if kind != "assign":
        return len(set(value[8:])) > 2  # the first characters may belong to the format
    made_up = not any(48 <= c < 58 for c in value) and PLACEHOLDER_WORDS.issuperset(w.lower() for w in _WORD.findall(value))
    return len(set(value)) > 2 and not made_up and value not in b"01234567890" and not _REFERENCE.fullmatch(value)


def scan(docs: DataFrame, owner: str = "source", repository: str = "doc_id", example_owners: int = EXAMPLE_OWNERS,
         into: str = "spans") -> DataFrame:
    """Add to every row its candidates, each with the verdict ``live``.

    A value is live if it is plausible and fewer than ``example_owners`` distinct owners have
    it.  Rows with a null owner count as one owner.  ``docs`` keeps its columns, rows and
    repeats; a null or empty text has an empty array.  The column ``into`` is added, in place of
    one of that name, and holds kind, start, end, value_start, value (hash), plausible,
    owners, repositories and live.
    """
    checkpoint_dir(docs.sparkSession)
    kept = docs.drop(into)
    names = [*kept.columns, into]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value_start", pa.int64()), ("value", pa.int64()), ("plausible", pa.bool_())])
    keys = [f.name for f in span]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(keys, s)) for s in find(t.as_py())] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(span))], names)

    marked = kept.mapInArrow(run, StructType([*kept.schema, *StructType.fromDDL(f"{into} {_SPANS}")]))
    # few texts have candidates; only those are written, numbered and joined
    row = free_name(marked, "row")
    some = marked.filter(F.size(into) > 0).withColumn(row, F.monotonically_increasing_id()).checkpoint()
    spans = some.select(F.col(row).alias("_row"), F.col(owner).alias("_owner"), F.col(repository).alias("_repository"), F.explode(into).alias("span"))
    held = (spans.groupBy(F.col("span.value").alias("value"), "_owner", "_repository").agg(F.lit(1))
            .groupBy("value", "_owner").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories")))
    judged = spans.withColumn("value", F.col("span.value")).join(held, "value").select("_row", F.struct(
        "span.*", "owners", "repositories", (F.col("span.plausible") & (F.col("owners") < example_owners)).alias("live")).alias("span"))
    order = {kind: i for i, (kind, *_) in enumerate(chain(BASE, FURTHER))}
    rank = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))
    whole = (judged.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct(F.col("span.start"), rank[F.col("span.kind")], "span"))).alias("_spans"))
             .select(F.col("_row").alias(row), F.transform("_spans", lambda s: s["span"]).alias(into)))
    with_spans = some.drop(into).join(whole, row).select(names)
    without = marked.filter(F.size(into) == 0).withColumn(into, F.array().cast(with_spans.schema[into].dataType))
    return without.unionByName(with_spans)


def reported(spans: str | Column = "spans") -> Column:
    """The spans to report: all of the base kinds, and those of further kinds that are live."""
    return F.filter(spans, lambda s: s["kind"].isin(BASE_KINDS) | s["live"])


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_live(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Replace the values of live secrets by a mark; copied examples, rows and columns stay."""
    spans, built = free_name(docs, "found_spans"), free_name(docs, "built_text")
    found = scan(docs, owner, repository, into=spans)
    live = F.array_sort(F.array_distinct(F.transform(F.filter(spans, lambda s: s["live"]), lambda s: F.struct(s["value_start"].alias("a"), s["end"].alias("b")))))
    # the text is built from the end of the last value on; a value that starts inside another is already gone
    done = F.aggregate(live, F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("at")), lambda acc, s: F.when(s["a"] < acc["at"], F.struct(
        acc["text"].alias("text"), F.greatest(acc["at"], s["b"]).alias("at"))).otherwise(F.struct(
            F.concat(acc["text"], F.substring(F.col("text"), (acc["at"] + 1).cast("int"), (s["a"] - acc["at"]).cast("int")), F.lit(MASK)).alias("text"), s["b"].alias("at"))))
    end = F.col(built)["at"]
    masked = found.withColumn(built, done).withColumn("text", F.when(end == 0, F.col("text")).otherwise(
        F.concat(F.col(built)["text"], F.substring(F.col("text"), (end + 1).cast("int"), F.length("text")))))
    return masked.select(docs.columns)
