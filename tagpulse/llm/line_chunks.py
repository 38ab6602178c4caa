"""Removing passages that repeat across documents, by content-defined chunks of short lines.

Texts are laid out in short lines of a few words, each ended by a word of a certain length. A
rolling hash over neighbouring lines chooses where chunks end: where it is smaller than on either
side. A passage thus falls into the same chunks wherever it stands, but for its first and last
words. Chunks whose hash occurs more than once are copies of the earliest one. Copied chunks that
follow each other there too are compared with it as one passage, character by character, and
widened outwards as long as both texts agree, which finds the passage's true ends. Built from
DataFrame functions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tagpulse.llm.storage import Workspace, unused_name

# The blank after about every third word, in any language that parts words by blanks. Looking back over
# fixed lengths is faster than over a range of them.
LINE_END = " (?:" + "|".join(rf"(?<={start}\S{{{n}}} )" for start in (r"\s", r"\A") for n in (3, 6, 7)) + ")"
STEPS = [1 << k for k in range(7, -1, -1)]  # how far a passage is widened: up to 255 characters a side
MARK = "\x01"  # stands between the chunks of a text


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _marked(text: Column) -> Column:
    """The text with a mark between its chunks. ``_plain`` gives the text back."""
    after_first = lambda values, first: F.array_prepend(values, first)  # every value stands beside the one before it

    def of_paragraph(paragraph: Column) -> Column:
        roll = lambda hashes: F.zip_with(hashes, after_first(hashes, F.lit(None).cast("long")), lambda own, last: own.bitwiseXOR(F.shiftleft(last, 1)))
        least = lambda rolled: F.transform(rolled, lambda own, k: (own < F.get(rolled, k - 1)) & (own < F.get(rolled, k + 1)))
        marked = lambda line, ended: F.when(ended, F.concat(F.lit(MARK), line)).otherwise(line)
        return _let(F.split(paragraph, LINE_END), lambda lines: F.when(F.size(lines) < 4, paragraph).otherwise(_let(
            F.transform(lines, lambda line: F.xxhash64(line)), lambda hashes: _let(
                roll(hashes), lambda rolled: F.array_join(F.zip_with(lines, after_first(least(rolled), F.lit(False)), marked), " ")))))

    escaped = F.when(F.contains(text, F.lit(MARK)) | F.contains(text, F.lit("\x02")), F.replace(
        F.replace(text, F.lit("\x02"), F.lit("\x02b")), F.lit(MARK), F.lit("\x02a"))).otherwise(text)
    return F.array_join(F.transform(F.split(escaped, r"\n(?!\n)"), of_paragraph), "\n" + MARK)


def _unmarked(text: Column) -> Column:
    return F.replace(text, F.lit(MARK), F.lit(""))


def _blank(text: Column) -> Column:
    """A passage may start or end a line in one text alone, so line breaks count as blanks."""
    return F.replace(text, F.lit("\n"), F.lit(" "))


def _plain(unmarked: Column) -> Column:
    return _let(unmarked, lambda text: F.when(F.contains(text, F.lit("\x02")), F.replace(
        F.replace(text, F.lit("\x02a"), F.lit(MARK)), F.lit("\x02b"), F.lit("\x02"))).otherwise(text))


def _with_chunks(text: Column, use) -> Column:
    """``use(of)`` with the chunks of a marked text and the bytes of the text without marks, each made once."""
    return _let(F.split(text, MARK), lambda chunks: _let(
        F.struct(chunks.alias("chunks"), F.array_join(chunks, "").cast("binary").alias("bytes")), use))


def _passage(of: Column, place: Column, size: Column) -> Column:
    """(start, core, before, after): some chunks of a text, where they start, and what stands around them.

    Places in a text count its bytes, so that finding one takes no walk over all characters before it.
    Up to 255 characters, and 510 bytes, are given from either side; a word that is cut there never goes.
    A line break stands for either end of the text. What parts the last word from the next belongs to ``after``.
    """
    reach = sum(STEPS)
    joined = lambda first, n: F.array_join(F.slice(of["chunks"], first, n), "")
    near = lambda first, n: F.make_valid_utf8(F.substring(of["bytes"], first + 1, n).cast("string"))
    end = lambda left: F.when(left <= 2 * reach, "\n").otherwise("")

    def around(start: Column, core: Column, rest: Column) -> Column:
        first = F.greatest(start - 2 * reach, F.lit(0))
        return F.struct(
            start.alias("start"), core.alias("core"),
            F.substring(F.concat(end(start), near(first, start - first)), -reach, reach).alias("before"),
            F.left(F.concat(near(rest, F.lit(2 * reach)), end(F.octet_length(of["bytes"]) - rest)), F.lit(reach)).alias("after"))

    return _let(joined(place + 1, size), lambda section: _let(
        F.struct(F.octet_length(joined(F.lit(1), place)).alias("start"), F.left(section, F.length(F.rtrim(_blank(section)))).alias("core")),
        lambda found: around(found["start"], found["core"], found["start"] + F.octet_length(found["core"]))))


def _agreeing(a: Column, b: Column) -> Column:
    """How many characters two texts have in common from their start."""
    return _let(F.struct(a.alias("a"), b.alias("b"), F.least(F.length(a), F.length(b)).alias("least")), lambda of: F.aggregate(
        F.array(*map(F.lit, STEPS)), F.lit(0), lambda n, step: F.when(
            (n + step <= of["least"]) & (F.substring(of["a"], n + 1, step) == F.substring(of["b"], n + 1, step)), n + step).otherwise(n)))


def _range(own: Column, first: Column, least_words: int) -> Column:
    """(start, end) of the whole passage that ``own`` shares with its first copy; null if it is none or too short.

    Only whole words go. Of the lines before the first and after the last line break, fewer than
    ``least_words`` words stay: they may just happen to stand there twice.
    """
    before = _let(_agreeing(F.reverse(_blank(own["before"])), F.reverse(_blank(first["before"]))), lambda n: F.right(own["before"], n))
    after = F.left(own["after"], _agreeing(_blank(own["after"]), _blank(first["after"])))
    before = F.regexp_replace(before, r"^[^ \n]*(?: |(?=\n)|$)", "")
    after = F.regexp_extract(after, r"(?s)^.*[ \n]", 0)
    few = rf"(?:[^ \n]* ){{0,{least_words - 2}}}[^ \n]*"

    enough = rf"^[ \n]*+(?:[^ \n]++[ \n]++){{{least_words - 1}}}[^ \n]"
    size = F.octet_length

    def trimmed(whole: Column) -> Column:
        return _let(F.regexp_replace(whole["text"], f"^{few}\\n|^ ", ""), lambda rest: _let(
            whole["start"] + size(whole["text"]) - size(rest), lambda start: _let(
                F.regexp_replace(rest, rf"\n{few}\z", "\n"), lambda rest: F.when(
                    F.rlike(rest, F.lit(enough)), F.struct(start.alias("start"), (start + size(rest)).alias("end"))))))

    whole = _let(before, lambda before: F.struct(F.concat(before, own["core"], after).alias("text"), (own["start"] - size(before)).alias("start")))
    return F.when(_blank(own["core"]) == _blank(first["core"]), _let(whole, trimmed))


def _without(text: Column, ranges: Column) -> Column:
    """The text, given as bytes, without some ranges of them, which may overlap."""
    start = F.struct(F.lit(b"").alias("kept"), F.lit(0).alias("at"))
    return F.aggregate(F.sort_array(ranges), start, lambda done, r: F.struct(
        F.concat(done["kept"], F.substring(text, done["at"] + 1, F.greatest(r["start"] - done["at"], F.lit(0)))).alias("kept"),
        F.greatest(done["at"], r["end"]).alias("at")), lambda done: F.concat(done["kept"], F.substring(text, done["at"] + 1, F.length(text)))).cast("string")


def remove_repeated_chunks(documents: DataFrame, least_words: int = 10) -> DataFrame:
    """Cut passages of ``least_words`` words or more from ``text`` that an earlier text, or this one, already holds.

    All such passages go that are whole lines, and others if they hold nearly as many words in
    whole chunks, as those of 50 words practically always do. Rows come back with all their
    columns. Earlier means a smaller doc_id, then an earlier row, then a smaller place in the text.
    Texts may end up empty; null texts and rows without a doc_id stay as they are and repeat
    nothing. Rows that share a doc_id are texts of their own.
    """
    work = Workspace(documents.sparkSession, "line-chunks")
    row = unused_name(documents, "row")
    numbered = work.keep_small(documents.withColumn("text", _marked(F.col("text"))).withColumn(row, F.monotonically_increasing_id()), "texts")
    texts = numbered.select(F.col(row).alias("row"), "text").where("row is not null")
    chunk = F.col("chunk")
    trimmed = F.when(F.endswith(chunk, F.lit("\n")), F.rtrim(_blank(chunk))).otherwise(F.rtrim(chunk))  # line breaks only end chunks
    chunks = work.keep_small(
        numbered.where("doc_id is not null").select("doc_id", F.col(row).alias("row"), F.posexplode(F.split("text", MARK)).alias("place", "chunk"))
        .select("doc_id", "row", "place", (F.size(F.split("chunk", " ")) - 1).alias("words"), trimmed.alias("chunk"))
        .where("chunk <> ''").withColumn("chunk", F.xxhash64("chunk")), "chunks")
    first = work.keep_small(
        chunks.groupBy("chunk").agg(F.min(F.struct("doc_id", "row", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("chunk", "first.row", "first.place").toDF("chunk", "first_row", "first_place"), "firsts")
    # All joins sort and merge, whatever the size: a broadcast would only suit small tables.
    # One shuffle by text serves all that follows up to the passages.
    copies = chunks.drop("doc_id").join(first.hint("merge"), "chunk").repartition("row")
    # What a text repeats over and over follows the copy before it, not the first one.
    previous = F.lag("place").over(Window.partitionBy("row", "chunk").orderBy("place"))
    source = lambda row, place: F.struct(F.col(row).alias("row"), F.col(place).alias("place"))
    sources = F.filter(F.array(F.when(F.col("first_row") != F.col("row"), source("first_row", "first_place")),
                               F.when(F.col("previous").isNotNull(), source("row", "previous"))), lambda s: s.isNotNull())
    followed = (copies.withColumn("previous", previous).select("row", "place", "words", F.explode(sources).alias("source"))
                .select("row", "place", "words", F.col("source.row").alias("first_row"), (F.col("place") - F.col("source.place")).alias("shift")))
    # Chunks in a row have places that rise with their rank.
    same = ["row", "first_row", "shift"]
    run = F.col("place") - F.row_number().over(Window.partitionBy(*same).orderBy("place"))
    passages = work.keep_small(
        followed.withColumn("run", run).groupBy(*same, "run")
        .agg(F.min("place").alias("place"), F.count(F.lit(1)).cast("int").alias("size"), F.sum("words").alias("words"))
        .where(F.col("words") >= least_words - 2).drop("run", "words"), "passages")  # no blank follows the last word of a line

    # Both joins take the same columns of the texts, so that Spark shuffles the texts once for both.
    firsts = passages.withColumnsRenamed({"row": "own_row", "first_row": "row"}).join(texts.hint("merge"), "row").select(
        F.col("own_row").alias("row"), "place", "size",
        _with_chunks(F.col("text"), lambda of: _passage(of, F.col("place") - F.col("shift"), F.col("size"))).alias("first"))
    repeated = firsts.groupBy("row").agg(F.collect_list(F.struct("place", "size", "first")).alias("repeated"))

    def without_repeated(of: Column) -> Column:
        compared = lambda p: _let(_passage(of, p["place"], p["size"]), lambda own: _range(own, p["first"], least_words))
        return _without(of["bytes"], F.filter(F.transform("repeated", compared), lambda found: found.isNotNull()))

    text = F.col("text")
    cut = texts.join(repeated.hint("merge"), "row", "left").select(
        F.col("row").alias(row), _plain(F.when(F.col("repeated").isNull(), _unmarked(text)).otherwise(_with_chunks(text, without_repeated))).alias("text"))
    return numbered.drop("text").join(cut.hint("merge"), row).select(*documents.columns)
