"""Line dedup: lines that repeat an earlier line, exactly or but for one word, are taken out.

The edit distance counts words put in, left out or replaced; the bound is one.  Equal lines
are merged first.  Two different lines within the bound share their first or their second
half, so only lines with a shared half go on.  For these all deletion variants are emitted
as hashed keys: lines that are equal without their word ``i`` differ by a replacement, and a
variant that is itself a whole line by an insertion.  Each key keeps only its earliest line,
so a variant shared by very many lines forms no pairs; a match with that line is verified
word by word.  A line goes if any earlier line is within the bound, also one that goes
itself; earlier means a smaller ``doc_id``, then a smaller line number.

Everything runs as DataFrame operations.  Texts are laid out in lines once; from then on
hashes are shuffled, and only the texts of lines with a shared half are read again.

Defined results for odd input: a NULL text stays NULL; blank lines stay; a line of fewer than
``min_words`` words goes only if it repeats an earlier one exactly; a row without ``doc_id``
comes before all others; rows repeated as a whole are one document and lose the same lines; a
document whose every line goes keeps an empty text; an empty table gives an empty result.  All
columns of the input are kept, whatever their names, but for an earlier ``removed_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.inputs import broadcast_if_few, read_corpus_table
from vigil.llm.statistics import WHITESPACE, let, words_of
from vigil.session import shared_root

PRIME = 2**31 - 1
PLACE = ["doc_id", "version", "n"]
HALVES = ["half_1", "half_2", "half_3", "half_4"]


def _evenly_spaced(line: str) -> Column:
    odd_space = F.col(line).rlike("[\\t\\x0B\\f\\r]|  ")
    return F.when(odd_space, F.regexp_replace(line, "[ \\t\\x0B\\f\\r]+", " ")).otherwise(F.col(line))


def _lines(documents: DataFrame, min_words: int) -> DataFrame:
    """The place, the hash ``h`` and the half keys of every line that is not blank.

    The half keys are hashes of the halves that a line shares with any line one word away,
    as the shorter and as the longer of both; lines of too few words have none.
    """
    # The text is hashed before its lines are laid out, once per document and not once per line.
    parts = documents.select("doc_id", F.xxhash64("text").alias("version"), F.split("text", "\n").alias("parts"))
    lines = parts.select("doc_id", "version", F.posexplode("parts").alias("n", "raw"))
    lines = lines.select(*PLACE, F.btrim("raw", F.lit(WHITESPACE)).alias("line")).where("line != ''")
    lines = lines.select(*PLACE, F.xxhash64("line").alias("h"), _evenly_spaced("line").alias("even"))
    n_words = F.octet_length("even") - F.octet_length(F.replace("even", F.lit(" "), F.lit(""))) + 1
    keys = []
    for shorter in ("n_words", "n_words - 1"):
        first = f"cast(floor(({shorter}) / 2) AS int)"
        keys.append(f"xxhash64('first', {shorter}, substring_index(even, ' ', {first}))")
        keys.append(f"xxhash64('second', {shorter}, substring_index(even, ' ', {first} - ({shorter})))")
    halves = [F.when(F.col("n_words") >= min_words, F.expr(key)).alias(name) for name, key in zip(HALVES, keys, strict=True)]
    return lines.withColumn("n_words", n_words).select(*PLACE, "h", *halves)


def _with_shared_half(distinct: DataFrame) -> DataFrame:
    """``h, first`` for each line that shares a half with a different line."""
    halves = distinct.select("h", F.explode(F.array(*HALVES)).alias("half")).where("half IS NOT NULL")
    shared = halves.groupBy("half").agg(F.min("h").alias("least"), F.max("h").alias("most")).where("least != most").select("half")
    found = halves.join(broadcast_if_few(shared.checkpoint()), "half", "left_semi").select("h").distinct().checkpoint()
    return distinct.select("h", "first").join(broadcast_if_few(found), "h", "left_semi")


def _with_texts(chosen: DataFrame, documents: DataFrame) -> DataFrame:
    """``h, own, line`` for the lines ``h, first``, read again from their documents."""
    wanted = chosen.groupBy(F.col("first.doc_id").alias("_id"), F.col("first.version").alias("_version")).agg(
        F.collect_list(F.struct("h", F.col("first").alias("own"))).alias("_wanted")
    ).checkpoint()
    texts = documents.select("doc_id", "text")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version"))
    line = lambda parts: F.transform("_wanted", lambda x: F.struct(
        x["h"].alias("h"), x["own"].alias("own"), F.btrim(F.get(parts, x["own"]["n"]), F.lit(WHITESPACE)).alias("line")
    ))
    found = texts.join(broadcast_if_few(wanted), same).select(F.inline(let(F.split("text", "\n"), line)))
    return found.dropDuplicates(["h"])


def _variants(lines: DataFrame) -> DataFrame:
    """All deletion variants of the lines ``h, line`` as ``key, side, h``.

    A variant's hash joins the sum of its word hashes with their sum weighted by position,
    which follows from sums over the whole line and up to the missing word.  ``side`` is 0
    for variants missing word ``i`` (matched by equal ones), 1 for a variant to be matched by
    a whole line and 2 for the whole line.
    """
    modulo = lambda x: F.pmod(x, F.lit(PRIME))
    words = lines.select("h", F.posexplode(F.split(_evenly_spaced("line"), " ")).alias("i", "word"))
    words = words.select("h", "i", modulo(F.xxhash64("word")).alias("x")).withColumn("at_place", modulo(F.col("x") * (F.col("i") + 1)))
    line = Window.partitionBy("h")
    summed = words.select(
        "*", F.sum("x").over(line.orderBy("i")).alias("up_to"), F.count("*").over(line).alias("n"),
        F.sum("x").over(line).alias("plain"), F.sum("at_place").over(line).alias("weighted"),
    )
    rest = [F.col("n") - 1, modulo(F.col("weighted") - F.col("at_place") - F.col("plain") + F.col("up_to")), F.col("plain") - F.col("x")]
    whole = F.when(F.col("i") == 0, F.xxhash64("n", modulo(F.col("weighted")), "plain"))
    keys = F.array(F.xxhash64(*rest, "i"), F.xxhash64(*rest), whole)
    return summed.select("h", F.posexplode(keys).alias("side", "key")).where("key IS NOT NULL")


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two word arrays are equal but for one word put in, left out or replaced."""
    def of(pair: Column) -> Column:
        x, y = pair["x"], pair["y"]
        differs = F.zip_with(x, y, lambda p, q: ~p.eqNullSafe(q))
        tail = lambda words, at: F.slice(words, at, F.greatest(F.size(words) - at + 1, F.lit(0)))
        return let(F.array_position(differs, True).cast("int"), lambda i: F.when(i == 0, True).otherwise(
            (tail(x, i + 1) == tail(y, i + 1)) | (tail(x, i) == tail(y, i + 1)) | (tail(x, i + 1) == tail(y, i))
        ))

    return let(F.struct(a.alias("x"), b.alias("y")), of)


def _near_repeats(candidates: DataFrame) -> DataFrame:
    """Hashes of the lines among ``h, own, line`` that are one word away from an earlier one."""
    variants = _variants(candidates).checkpoint()
    shared = variants.groupBy("key").agg(F.min("h").alias("least"), F.max("h").alias("most")).where("least != most").select("key")
    matched = variants.join(broadcast_if_few(shared.checkpoint()), "key").join(candidates.select("h", "own"), "h")
    matched = matched.select("key", "side", F.struct("own", "h").alias("own")).checkpoint()
    of_side = lambda k: F.min(F.when(F.col("side") == k, F.col("own")))
    earliest = matched.groupBy("key").agg(of_side(0).alias("equal"), of_side(2).alias("whole"), of_side(1).alias("longer"))
    other = F.when(F.col("side") == 0, F.col("equal")).when(F.col("side") == 1, F.col("whole")).otherwise(F.col("longer"))
    pairs = matched.join(earliest, "key").select("own", other.alias("other")).where("other < own")
    pairs = pairs.select(F.col("own.h").alias("h"), F.col("other.h").alias("h2")).distinct()
    text = candidates.select("h", "line")
    both = pairs.join(text, "h").join(text.select(F.col("h").alias("h2"), F.col("line").alias("line2")), "h2")
    return both.where(within_one_word(words_of(F.col("line")), words_of(F.col("line2")))).select("h").distinct()


def remove_repeated_lines(documents: DataFrame, min_words: int = 3) -> DataFrame:
    """``documents`` (``doc_id, text`` and any others) without repeated lines, and ``removed_lines``, their number.

    Lines of fewer than ``min_words`` words are compared for exact repeats only.
    """
    shared_root(documents.sparkSession)
    lines = _lines(documents, min_words).checkpoint()
    distinct = lines.groupBy("h", *HALVES).agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("uses")).checkpoint()
    near = _near_repeats(_with_texts(_with_shared_half(distinct), documents).checkpoint()).withColumn("near", F.lit(True))
    repeated = distinct.select("h", "first", "uses").join(near, "h", "left").where("uses > 1 OR near").select("h", "first", "near").checkpoint()
    gone = lines.select("h", *PLACE).join(broadcast_if_few(repeated), "h").where(
        F.col("near") | ~F.struct(*PLACE).eqNullSafe(F.col("first"))
    )
    numbers = gone.groupBy("doc_id", "version").agg(F.collect_set("n").alias("gone"))
    numbers = numbers.select(F.struct("doc_id", "version", "gone").alias("_found"))
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("_row"))
    text = F.col("_row.text")
    same = F.col("_row.doc_id").eqNullSafe(F.col("_found.doc_id")) & (F.xxhash64(text) == F.col("_found.version"))
    kept = let(F.split(text, "\n"), lambda parts: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "_found.gone"), lambda i: F.get(parts, i)), "\n"
    ))
    return rows.join(numbers, same, "left").select(
        *(F.when(F.col("_found").isNull(), text).otherwise(kept).alias("text") if c == "text" else F.col("_row")[c].alias(c)
          for c in documents.columns if c != "removed_lines"),
        F.coalesce(F.size("_found.gone"), F.lit(0)).alias("removed_lines"),
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table without repeated lines: ``doc_id, text, removed_lines``."""
    return remove_repeated_lines(read_corpus_table(spark, root, "documents").select("doc_id", "text"))
