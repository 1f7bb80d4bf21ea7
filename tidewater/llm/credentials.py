"""Find secrets in texts with regular expressions behind a trigram index.

Each pattern is turned into a Boolean query over trigrams that any match must
contain.  Postings of these trigrams are intersected, and the pattern runs on
the documents that remain.  A pattern without such trigrams scans every text.
All work on texts is done by built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A pattern; matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
]
MORE_RULES = [
    Rule("key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("forge", r"gh[pousr]_[A-Za-z0-9]{36,}"),
]
MOST_STRINGS = 64
# Running sums over a text's matches are taken in strides, since each step copies what it has found so far.
STRIDE = 256
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"

# A query is a trigram, a pair ("and" | "or", parts), or None when any text may match.


def _join(how: str, parts: list):
    if how == "or" and (None in parts or not parts):
        return None
    parts = sorted({p for p in parts if p is not None}, key=repr)
    return parts[0] if len(parts) == 1 else (how, tuple(parts)) if parts else None


def _strings(item) -> set[str] | None:
    """All strings that a part of a pattern can match, if they are few."""
    code, arg = item
    if code is op.LITERAL:
        return {chr(arg).lower()}
    if code is op.IN and all(c is op.LITERAL for c, _ in arg):
        return {chr(a).lower() for _, a in arg}
    if code is op.SUBPATTERN:
        return _sequence(arg[3])
    if code is op.BRANCH:
        found = [_sequence(part) for part in arg[1]]
        return None if None in found else set().union(*found)
    if code in (op.MAX_REPEAT, op.MIN_REPEAT) and arg[1] == 1:
        inner = _sequence(arg[2])
        return inner and inner | ({""} if arg[0] == 0 else set())
    return None


def _sequence(items) -> set[str] | None:
    found = {""}
    for item in items:
        more = _strings(item)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def _needs(items):
    run, parts = {""}, []
    close = lambda: parts.append(_join("or", [_join("and", [s[i : i + 3] for i in range(len(s) - 2)]) for s in run]))
    for code, arg in items:
        more = _strings((code, arg))
        if more is not None and len(run) * len(more) <= MOST_STRINGS:
            run = {a + b for a in run for b in more}
            continue
        close()
        run = more if more is not None else {""}
        if more is None and code is op.SUBPATTERN:
            parts.append(_needs(arg[3]))
        elif more is None and code is op.BRANCH:
            parts.append(_join("or", [_needs(part) for part in arg[1]]))
        elif more is None and code in (op.MAX_REPEAT, op.MIN_REPEAT) and arg[0] > 0:
            parts.append(_needs(arg[2]))
    close()
    return _join("and", parts)


def trigram_query(pattern: str):
    """Lower-case trigrams that every match of a pattern contains, as a Boolean query."""
    return _needs(list(_parser.parse(pattern)))


def _trigrams(query) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1])) if query else set()


def _holds(query, held: Column) -> Column:
    if isinstance(query, str):
        return F.array_contains(held, query)
    found = [_holds(part, held) for part in query[1]]
    whole = found[0]
    for part in found[1:]:
        whole = whole & part if query[0] == "and" else whole | part
    return whole


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _strides(items: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / STRIDE).cast("int")), lambda i: F.slice(items, i * STRIDE + 1, F.lit(STRIDE)))


def _running(strides: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """0, then the outcome after each stride."""
    return F.aggregate(strides, F.array(F.lit(0)), lambda seen, stride: F.concat(seen, F.array(combine(F.element_at(seen, -1), stride))))


def _matches(text: Column, rule: Rule) -> Column:
    """Size of each match of a rule, the gap before it, and whether it is long enough."""
    pattern = F.lit(rule.pattern)
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    found = F.arrays_zip(F.slice(gaps, 1, F.size(sizes)).alias("gap"), sizes.alias("size"), values.alias("value"))
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast("array<struct<gap:int,size:int,value:int>>"))


def _spans(rule: Column) -> Column:
    """Places of the matches of a rule, from their sizes and gaps."""

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + match["size"]
        span = F.array(F.struct(start.alias("start"), rule["rank"].alias("rank"), rule["kind"].alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(match["value"] >= rule["least"], F.concat(state["found"], span)).otherwise(state["found"]).alias("found"))

    def located(strides: Column, starts: Column) -> Column:
        state = lambda i: F.struct(starts[i].alias("at"), F.array().cast(SPANS).alias("found"))
        return F.flatten(F.transform(strides, lambda stride, i: F.aggregate(stride, state(i), step, lambda last: last["found"])))

    total = lambda at, stride: F.aggregate(stride, at, lambda end, match: end + match["gap"] + match["size"])
    return _bind(_strides(rule["matches"]), lambda strides: _bind(_running(strides, total), lambda starts: located(strides, starts)))


def _candidates(docs: DataFrame, queries: list) -> DataFrame:
    """doc_id, version and the numbers of the queries that a document's postings fulfil."""
    low = docs.select("doc_id", F.xxhash64("text").alias("version"), F.lower("text").alias("low"))
    listed = sorted(set().union(*map(_trigrams, queries)))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in listed]))
    postings = low.select("doc_id", "version", F.explode(held).alias("trigram"))
    met = postings.groupBy("doc_id", "version").agg(F.collect_set("trigram").alias("held"))
    fits = [F.when(_holds(query, F.col("held")), F.lit(i)) for i, query in enumerate(queries) if query is not None]
    return met.select("doc_id", "version", F.array_compact(F.array(*fits)).alias("rules")).where("size(rules) > 0")


def _with_spans(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Each row of ``docs`` as ``row``, with version and spans; texts are shuffled once, to meet their candidates."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("version"))
    if any(query is not None for query in queries):
        same = F.expr("d.row.doc_id <=> c.doc_id and d.version = c.version")
        rows = rows.alias("d").join(_candidates(docs, queries).alias("c"), same, "left").select("d.*", "c.rules")
    found = []
    for i, rule in enumerate(rules):
        matches = _matches(F.coalesce("row.text", F.lit("")), rule)
        matches = matches if queries[i] is None else F.when(F.array_contains("rules", i), matches)
        found.append(F.struct(F.lit(i).alias("rank"), F.lit(rule.kind).alias("kind"), F.lit(rule.least).alias("least"), matches.alias("matches")))
    found = F.filter(F.array(*found), lambda rule: F.size(rule["matches"]) > 0)
    return rows.select("row", "version", F.array_sort(F.flatten(F.transform(found, _spans))).alias("spans"))


def find_secrets(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """doc_id, version (a hash of the text) and spans (start, rank, kind, end) of each document.

    Places count characters from 0, ends are exclusive, and spans are ordered
    by start and then by rule.  Matches of one rule don't overlap.  A null text
    counts as empty.  Rows that share a doc_id are told apart by ``version``,
    and a null doc_id is an id like any other.
    """
    return _with_spans(docs.select("doc_id", "text"), rules).select("row.doc_id", "version", "spans")


def mask_secrets(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind in brackets.

    Overlapping secrets are replaced as one, named after the first.  A null
    text stays null.
    """
    text = F.col("row.text")
    last_end = lambda end, stride: F.greatest(end, F.array_max(F.transform(stride, lambda span: span["end"])))

    def part(stride: Column, begin: Column, end: Column) -> Column:
        """The text between two ends with the secrets of a stride replaced."""

        def step(piece: Column, state: Column, span: Column) -> Column:
            before = F.substr(piece, state["at"] - begin + 1, span["start"] - state["at"])
            more = F.concat(state["done"], before, F.lit("["), span["kind"], F.lit("]"))
            done = F.when(span["start"] >= state["at"], more).otherwise(state["done"])
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), done.alias("done"))

        start = F.struct(begin.alias("at"), F.lit("").alias("done"))
        return _bind(F.substr(text, begin + 1, end - begin), lambda piece: F.aggregate(stride, start, lambda state, span: step(piece, state, span), lambda state: state["done"]))

    def joined(strides: Column, ends: Column) -> Column:
        parts = F.transform(strides, lambda stride, i: part(stride, ends[i], ends[i + 1]))
        return F.concat(F.array_join(parts, ""), F.substr(text, F.element_at(ends, -1) + 1))

    masked = _bind(_strides(F.col("spans")), lambda strides: _bind(_running(strides, last_end), lambda ends: joined(strides, ends)))
    masked = F.when(F.size("spans") > 0, masked).otherwise(text)
    return _with_spans(docs, rules).select(*[masked.alias("text") if c.lower() == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, so that they can be masked or their owners warned."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"), BASE_RULES + MORE_RULES)
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.rank = {i})) as long)").alias(f"n_{rule.kind}") for i, rule in enumerate(BASE_RULES)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
