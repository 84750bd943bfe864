"""How far the sources of a language differ in vocabulary, and by which terms.

1. One aggregation finds each language's terms that enough documents hold.
2. They are sorted across the cluster; every partition turns its range into a
   minimal transducer, and the ranges' transducers are joined (see
   ``transducer``).  A vocabulary beyond ``PASS_TERMS`` is split over several,
   each with its own pass over the texts.
3. The texts stream through the transducer, which turns words into ordinals;
   occurrences are summed per source and ordinal.
4. Ranges of ordinals are compared for all sources at once.  Ties among terms
   go by ordinal, and only the terms reported are turned back into text.

Everything is exact: shares are integers per billion.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.hashing import text_slices
from cadenza.llm.storage import stored
from cadenza.llm.transducer import Builder, Transducer

#: Terms that one pass over the texts recounts; bounds what is sent to the tasks.
PASS_TERMS = 4_000_000
#: Characters of text that go through the transducer at a time, and terms counted before they are handed on.
BLOCK_CHARS, HELD_TERMS = 12_000_000, 400_000
#: Terms compared at a time, and cells of one matrix of sources and terms.
RANGE_TERMS, CELLS = 4096, 4_000_000
SHARE = 1_000_000_000

_OTHER = bytes(b for b in range(0x80) if not chr(b).isalpha())
_FOLD = bytes.maketrans(_OTHER + bytes(range(65, 91)), b" " * len(_OTHER) + bytes(range(97, 123)))

#: The whole report in SQL, over a table documents.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[a-z\x{80}-\x{10FFFF}]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 10),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM docs),
held AS (SELECT lang, source, term, count(*) AS c FROM words JOIN kept USING (lang, term) GROUP BY lang, source, term),
counts AS (
    SELECT lang, source, term, coalesce(c, 0) AS c
    FROM groups JOIN kept USING (lang) LEFT JOIN held USING (lang, source, term)),
shares AS (
    SELECT lang, source, term, c,
           1 + (1000000000::HUGEINT * (c + 2)) // (sum(c) OVER (PARTITION BY lang, source) + 2 * v) AS p
    FROM counts JOIN sizes USING (lang)),
overall AS (
    SELECT lang, term, 1 + (1000000000::HUGEINT * (c + 2)) // (sum(c) OVER (PARTITION BY lang) + 2 * v) AS q
    FROM (SELECT lang, term, sum(c) AS c FROM counts GROUP BY lang, term) JOIN sizes USING (lang)),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
    GROUP BY a.lang, a.source, b.source),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0)::BIGINT AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs ON pairs.lang = a.lang AND pairs.source = a.source AND pairs.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (((p - q) * (p - q)) // (p + q))::BIGINT
    FROM shares JOIN overall USING (lang, term) WHERE c > 0 AND p > q)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 10
"""


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of these hold each term, by language."""
    held: dict[str, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            columns = [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "docs"])
        held.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            held[lang].update(set(text.as_py().encode().translate(_FOLD).split()))
            if len(held[lang]) > HELD_TERMS:
                yield from rows()
    yield from rows()


def _range_transducers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One packed transducer per language in a sorted partition."""
    terms: dict[str, list[bytes]] = defaultdict(list)
    for batch in batches:
        for lang, term in zip(batch.column("lang").to_pylist(), batch.column("term").cast(pa.binary()).to_pylist()):
            terms[lang].append(term)
    for lang, own in terms.items():
        builder = Builder()
        row = {"lang": lang, "first": own[0], "terms": len(own), "start": builder.build(own), **builder.pack()}
        yield pa.RecordBatch.from_pylist([row], schema=_PACKED)


_PACKED = pa.schema(
    [("lang", pa.string()), ("first", pa.binary()), ("terms", pa.int64()), ("start", pa.int32())]
    + [(name, pa.binary()) for name in ("finals", "degrees", "labels", "children")]
)


def _passes(packed: DataFrame) -> Iterator[dict[str, tuple[int, Transducer]]]:
    """For each pass, by language: the ordinal its transducer begins with, and the transducer."""
    ranges = packed.select("lang", "first", "terms").orderBy("lang", "first").collect()  # a row per range
    at, seen = 0, Counter()
    while at < len(ranges):
        end, terms = at, 0
        while end < len(ranges) and (end == at or terms + ranges[end]["terms"] <= PASS_TERMS):
            terms += ranges[end]["terms"]
            end += 1
        first, last = ranges[at], ranges[end - 1]
        key = F.struct("lang", "first")
        low, high = (F.struct(F.lit(r["lang"]).alias("lang"), F.lit(bytes(r["first"])).alias("first")) for r in (first, last))
        out, builders = {}, {}
        for row in packed.where((key >= low) & (key <= high)).orderBy("lang", "first").collect():  # at most PASS_TERMS terms
            lang = row["lang"]
            builder, start = builders.setdefault(lang, (Builder(), None))
            own = builder.add(row.asDict(), row["start"])
            builders[lang] = builder, own if start is None else builder.join(start, own)
        for lang, (builder, start) in builders.items():
            transducer = Transducer(builder, start)
            out[lang] = seen[lang], transducer
            seen[lang] += transducer.size
        yield out
        at = end


def _recount(docs: DataFrame, vocabulary, groups: dict[tuple[str, str], int]) -> DataFrame:
    """Occurrences of the vocabulary's terms: the group's number and the ordinal, packed into one key, with a count."""
    letters = np.zeros(256, bool)
    letters[[*range(97, 123), *range(128, 256)]] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducers = vocabulary.value
        for batch in batches:
            rows: dict[str, list[int]] = defaultdict(list)
            langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
            for i, lang in enumerate(langs):
                rows[lang].append(i)
            for lang, own in rows.items():
                if lang not in transducers:
                    continue
                base, transducer = transducers[lang]
                texts = batch.column("text").take(pa.array(own)).to_pylist()
                for lo, hi in text_slices(texts, BLOCK_CHARS):
                    parts = [t.encode().lower() for t in texts[lo:hi]]
                    data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
                    inside = letters[data]
                    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
                    starts, ends = edges[0::2], edges[1::2]
                    text = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), starts, side="left")
                    group = np.array([groups[lang, sources[i]] for i in own[lo:hi]], np.int64)
                    found = transducer.ordinals(data, starts, ends)
                    known = found >= 0
                    key, n = np.unique(group[text[known]] << 32 | found[known] + base, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], names=["key", "n"])

    return docs.mapInArrow(run, "key bigint, n bigint")


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(``SHARE`` * (count + 2) / (total + 2 * terms)), by long division so that no product overflows."""
    whole = total + 2 * terms
    rest, out = counts.astype(np.int64) + 2, np.zeros(counts.shape, np.int64)
    for _ in range(3):
        rest *= 1000
        out = out * 1000 + rest // whole
        rest %= whole
    return out + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _compare(members: dict[str, list[int]], lang_of: list[str], totals: dict[int, int], sizes: dict[str, int]):
    """Compares all sources of a language over one range of its terms."""

    def run(table: pa.Table) -> pa.Table:
        key, n = table.column("key").to_numpy(), table.column("n").to_numpy()
        group, ordinal = key >> 32, key & 0xFFFFFFFF
        lang = lang_of[int(group[0])]
        own = np.array(members[lang])
        terms, column = np.unique(ordinal, return_inverse=True)  # every kept term occurs somewhere
        counts = np.zeros((len(own), len(terms)), np.int64)
        counts[np.searchsorted(own, group), column] = n
        p = np.array([shares(c, totals.get(int(g), 0), sizes[lang]) for g, c in zip(own, counts)])
        q = shares(counts.sum(axis=0), sum(totals.get(int(g), 0) for g in own), sizes[lang])
        out = []
        for i, g in enumerate(own):
            if i + 1 < len(own):
                value = _difference(p[i + 1 :], p[i]).sum(axis=1)
                out.append((np.full(len(value), g), own[i + 1 :], np.full(len(value), -1), value))
            above = np.flatnonzero((counts[i] > 0) & (p[i] > q))
            value = _difference(p[i][above], q[above])
            best = np.lexsort((above, -value))[:10]
            out.append((np.full(len(best), g), np.full(len(best), -1), terms[above[best]], value[best]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*out)]
        return pa.Table.from_arrays([pa.array(c) for c in columns], names=["group", "other", "ordinal", "value"])

    return run


def _named(spark: SparkSession, top: DataFrame, vocabularies: list, lang_of: list[str]) -> DataFrame:
    """``top`` (group, ordinal, value) with its terms as ``item``."""
    out = spark.createDataFrame([], "group bigint, item string, ordinal bigint, value bigint")
    for vocabulary in vocabularies:

        def run(batches: Iterator[pa.RecordBatch], vocabulary=vocabulary) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    base, transducer = vocabulary.value.get(lang_of[row["group"]], (0, None))
                    if transducer is not None and base <= row["ordinal"] < base + transducer.size:
                        rows.append(row | {"item": transducer.term(row["ordinal"] - base).decode()})
                names = ("group", "item", "ordinal", "value")
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], k) for c, k in zip(names, kinds)], names=names)

        out = out.unionByName(top.mapInArrow(run, out.schema))
    return out


def source_divergence(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Differences between the sources of each language: lang, source, part, item, value, rank.

    A term is a run of ASCII letters and characters beyond ASCII, only A-Z
    lower-cased; a language keeps those in at least ``min_docs`` of its
    documents.  Part ``pair`` compares a source with every other one of its
    language over all kept terms.  Part ``term`` lists the ten terms that a
    source uses more than its language does and that tell them apart most.
    Higher values differ more; equal ones go by item.

    NULL text, lang and source count as ''.  Every row is a document, repeated
    ones too.  A source without terms is compared all the same; where a
    language keeps no term, all its pairs have value 0.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # The report has a row per pair of sources, so their list is small beside it.
    groups = sorted((r["lang"], r["source"]) for r in docs.select("lang", "source").distinct().collect())
    number = {g: i for i, g in enumerate(groups)}
    members: dict[str, list[int]] = defaultdict(list)
    for i, (lang, _) in enumerate(groups):
        members[lang].append(i)
    lang_of = [lang for lang, _ in groups]

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = docs.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, docs bigint")
    kept = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).select("lang", "term")
    kept = stored(kept, "kept-terms")
    in_order = kept.repartitionByRange(partitions, "lang", "term").sortWithinPartitions("lang", "term")
    ddl = "lang string, first binary, terms bigint, start int, finals binary, degrees binary, labels binary, children binary"
    packed = stored(in_order.mapInArrow(_range_transducers, ddl), "term-ranges")

    sizes: Counter = Counter()
    vocabularies, counts = [], spark.createDataFrame([], "key bigint, n bigint")
    for vocabulary in _passes(packed):
        sizes.update({lang: transducer.size for lang, (_, transducer) in vocabulary.items()})
        vocabularies.append(spark.sparkContext.broadcast(vocabulary))
        counts = counts.unionByName(_recount(docs, vocabularies[-1], number))
    counts = stored(counts.groupBy("key").agg(F.sum("n").alias("n")), "source-counts")
    totals = {r["group"]: r["n"] for r in counts.groupBy(F.shiftright("key", 32).alias("group")).agg(F.sum("n").alias("n")).collect()}

    names = spark.createDataFrame([(i, lang, source) for i, (lang, source) in enumerate(groups)], "group bigint, lang string, source string")
    width = max(1, min(RANGE_TERMS, CELLS // max([1, *map(len, members.values())])))
    first = {lang: own[0] for lang, own in members.items()}
    langs = spark.createDataFrame([(i, first[lang]) for i, (lang, _) in enumerate(groups)], "group bigint, first bigint")
    ranged = counts.withColumn("group", F.shiftright("key", 32)).join(langs, "group").select(
        "first", F.floor(F.col("key").bitwiseAND(0xFFFFFFFF) / width).alias("range"), "key", "n"
    )
    compare = _compare(dict(members), lang_of, totals, dict(sizes))
    compared = stored(
        ranged.groupBy("first", "range").applyInArrow(compare, "group bigint, other bigint, ordinal bigint, value bigint"), "compared"
    )

    one_way = compared.where("other >= 0").groupBy("group", "other").agg(F.sum("value").alias("value"))
    both_ways = one_way.unionByName(one_way.select(F.col("other").alias("group"), F.col("group").alias("other"), "value"))
    others = names.select(F.col("group").alias("other"), "lang", F.col("source").alias("item"))
    pairs = (
        names.join(others, "lang").where("group <> other")
        .join(both_ways, ["group", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    )
    order = Window.partitionBy("group").orderBy(F.desc("value"), "ordinal")
    top = compared.where("other < 0").select("group", "ordinal", "value").withColumn("rank", F.row_number().over(order)).where("rank <= 10")
    top_named = _named(spark, top.drop("rank"), vocabularies, lang_of).withColumn("rank", F.row_number().over(order))
    terms = top_named.join(names, "group").select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    return pairs.unionByName(terms)
