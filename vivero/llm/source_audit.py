"""Show how the sources of each language differ in the words that they use.

Texts are counted into terms: how often each source of a language uses each of
the terms that the language keeps.  Two sources, or a source and its whole
language, are then compared by the shares that they give to the same term.

The value of a term depends on two counts alone.  So terms are first gathered
into cells of equal counts, and each cell is valued once, whatever number of
terms it has.  To rank a source's terms, its cells are put in order of value,
cells of equal value are merged, and the number of terms before each is added
up.  Only the cells that reach into the wanted ranks are expanded into terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vivero.llm.tokens import LOWER_ASCII, byte_set, chunks, text_buffer
from vivero.session import stored

LEAST_DOCUMENTS = 3
MOST_RANKS = 200
#: Shares are whole numbers, in parts of this.
SCALE = 1_000_000_000
#: A task sends its counts on when it holds this many.
HELD_COUNTS = 500_000

TERM_BYTES = byte_set([(0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
#: Turns A-Z into a-z and all that isn't part of a term into a space.
TERMS_ONLY = np.where(TERM_BYTES, LOWER_ASCII, 0x20).astype(np.uint8).tobytes()

COUNTS_SCHEMA = "lang string, source string, term string, n bigint, docs bigint"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms with their occurrences and documents by group, in parts; each group also gets a row without a term."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def sent() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            size = len(n) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size), pa.array([source] * size), pa.array([b"", *n], pa.binary()).cast(pa.string()),
                 pa.array([0, *n.values()], pa.int64()), pa.array([0, *map(docs.__getitem__, n)], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        held.clear()

    for batch in chunks(batches):
        data, offsets = text_buffer(batch.column("text"))
        raw = data.tobytes()
        for row, group in enumerate(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())):
            n, docs = held.setdefault(group, (Counter(), Counter()))
            terms = raw[offsets[row]:offsets[row + 1]].translate(TERMS_ONLY).split()
            n.update(terms)
            docs.update(set(terms))
        if sum(len(n) for n, _ in held.values()) > HELD_COUNTS:
            yield from sent()
    yield from sent()


def count_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Write how often each (lang, source) uses each term that enough of the language's documents hold.

    lang_n is the term's count in the whole language, and ``first`` marks one of
    its rows there.  Each group also has a row with an empty term and no counts.
    """
    texts = docs.select(F.col("text").cast("string"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                                                        for c in ("lang", "source")))
    term = Window.partitionBy("lang", "term")
    return stored(texts.mapInArrow(_count, COUNTS_SCHEMA).repartition("lang", "term")
                  .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                  .select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"),
                          F.sum("docs").over(term).alias("lang_docs"),
                          (F.min("source").over(term) == F.col("source")).alias("first"))
                  .where((F.col("lang_docs") >= least_documents) | (F.col("term") == "")), "term-counts")


def share(count: Column | int, size: Column) -> Column:
    """One more than the share of a count among ``size``, rounded down, with one added to each term's count."""
    count = F.lit(count) if isinstance(count, int) else count
    # Decimal, as a count times the scale can pass the range of 64 bits.
    part = (count + 1).cast("decimal(20,0)") * F.lit(SCALE)
    return F.call_function("div", part, size.cast("decimal(20,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    """The square of the difference of two shares, over the second, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def _sizes(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of each language its terms and size, and of each group its size; a size counts one more for each term."""
    langs = counts.groupBy("lang").agg(F.sum(((F.col("term") != "") & F.col("first")).cast("long")).alias("terms"),
                                       F.sum("n").alias("lang_size"))
    langs = langs.withColumn("lang_size", F.greatest(F.col("lang_size") + F.col("terms"), F.lit(1)))
    groups = (counts.groupBy("lang", "source").agg(F.sum("n").alias("size")).join(langs, "lang")
              .withColumn("size", F.greatest(F.col("size") + F.col("terms"), F.lit(1))))
    return langs, groups


def source_pairs(counts: DataFrame) -> DataFrame:
    """How far each source is from each other source of its language, over all terms.

    Most terms are missing from one source or both.  So every term is first
    valued as missing from both, then corrected for the terms of each source,
    and corrected again for those that both have.
    """
    _, groups = _sizes(counts)
    used = counts.where("term != ''").select("lang", "source", "term", "n")
    one, two = (groups.select("lang", F.col("source").alias(name), F.col("size").alias(f"{name}_size"), *more)
                for name, more in (("source", ["terms"]), ("item", [])))
    pairs = one.join(two, "lang").where("source != item")
    value = lambda a, b: divergence(share(a, F.col("source_size")), share(b, F.col("item_size")))
    added = lambda many, x: (many.cast("decimal(38,0)") * x).alias("value")
    key, a, b, many = ["lang", "source", "item"], F.col("a"), F.col("b"), F.col("many")
    alone = used.groupBy("lang", "source", F.col("n").alias("a")).agg(F.count(F.lit(1)).alias("many"))
    shared = (used.withColumnRenamed("n", "a").join(used.select("lang", "term", F.col("source").alias("item"), F.col("n").alias("b")),
                                                    ["lang", "term"]).where("source != item")
              .groupBy(*key, "a", "b").agg(F.count(F.lit(1)).alias("many")))
    parts = [pairs.select(*key, added(F.col("terms"), value(0, 0))),
             pairs.join(alone, ["lang", "source"]).select(*key, added(many, value(a, 0) - value(0, 0))),
             pairs.join(alone.withColumnsRenamed({"source": "item", "a": "b"}), ["lang", "item"])
             .select(*key, added(many, value(0, b) - value(0, 0))),
             pairs.join(shared, key).select(*key, added(many, value(a, b) - value(a, 0) - value(0, b) + value(0, 0)))]
    total = parts[0].union(parts[1]).union(parts[2]).union(parts[3]).groupBy(*key).agg(F.sum("value").cast("long").alias("value"))
    return total.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))


def leading_terms(counts: DataFrame, most: int = MOST_RANKS) -> DataFrame:
    """The terms that each source uses more than its language does, by value, up to rank ``most``."""
    langs, groups = _sizes(counts)
    used, group = counts.where("term != ''"), ["lang", "source"]
    p, q = share(F.col("n"), F.col("size")), share(F.col("lang_n"), F.col("lang_size"))
    cells = (used.groupBy(*group, "n", "lang_n").agg(F.count(F.lit(1)).alias("many")).join(groups, group)
             .where(p > q).select(*group, "n", "lang_n", "many", divergence(p, q).alias("value")))
    by_value = Window.partitionBy(*group).orderBy(F.desc("value"))
    # Each value has a term at least, so values beyond the wanted ranks can go before any are added up.
    values = (cells.groupBy(*group, "value").agg(F.sum("many").alias("many"))
              .withColumn("at", F.row_number().over(by_value)).where(F.col("at") <= most)
              .withColumn("before", F.sum("many").over(by_value) - F.col("many")).where(F.col("before") < most))
    wanted = cells.drop("many").join(values.select(*group, "value", "before"), [*group, "value"])
    in_value = Window.partitionBy(*group, "value").orderBy("term")
    return (used.join(wanted, [*group, "n", "lang_n"]).withColumn("at", F.row_number().over(in_value)).where(F.col("at") <= most)
            .withColumn("rank", (F.col("before") + F.col("at")).cast("int")).where(F.col("rank") <= most)
            .select(*group, F.col("term").alias("item"), "value", "rank"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_ranks: int = MOST_RANKS) -> DataFrame:
    """Compare the sources of each language in ``docs`` (text, lang, source) with each other and with the language.

    A term is a run of letters or of characters beyond ASCII, with A-Z in lower
    case.  A language keeps the terms that at least ``least_documents`` of its
    documents hold.  Rows are (lang, source, part, item, value, rank): part
    "pair" has all other sources of the language, part "term" the leading terms
    of the source.  Equal values are ranked by item in UTF-8 order.  A null
    text, lang or source counts as empty; repeated documents count again.
    """
    counts = count_terms(docs, least_documents)
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return source_pairs(counts).select(*columns("pair")).union(leading_terms(counts, most_ranks).select(*columns("term")))


#: The same audit, for DuckDB.
SOURCE_AUDIT_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[a-z\x{80}-\x{10FFFF}]+') AS terms
    FROM documents),
counted AS (
    SELECT id, lang, source, term, count(*) AS n FROM (SELECT id, lang, source, unnest(terms) AS term FROM texts) GROUP BY ALL),
kept AS (SELECT lang, term, sum(n)::HUGEINT AS n FROM counted GROUP BY ALL HAVING count(*) >= 3),
langs AS (SELECT lang, sum(n) + count(*) AS size FROM kept GROUP BY ALL),
used AS (SELECT lang, source, term, sum(n)::HUGEINT AS n FROM counted SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM texts),
sizes AS (
    SELECT g.lang, g.source, coalesce((SELECT sum(n) FROM used u WHERE u.lang = g.lang AND u.source = g.source), 0)
           + (SELECT count(*) FROM kept k WHERE k.lang = g.lang) AS size
    FROM groups g),
shares AS (
    SELECT lang, source, term, coalesce(u.n, 0) AS n, 1 + 1000000000 * (coalesce(u.n, 0) + 1) // s.size AS p,
           1 + 1000000000 * (k.n + 1) // l.size AS q
    FROM sizes s JOIN kept k USING (lang) JOIN langs l USING (lang) LEFT JOIN used u USING (lang, source, term)),
pairs AS (
    SELECT a.lang, a.source, b.source AS item,
           coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // y.p) FROM shares x JOIN shares y USING (lang, term)
                     WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source),
typical AS (SELECT lang, source, term AS item, (p - q) * (p - q) // q AS value FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, 'pair' AS part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)::INT AS rank
FROM pairs
UNION ALL
SELECT lang, source, 'term', item, value::BIGINT, row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)::INT AS rank
FROM typical QUALIFY rank <= 200
"""
