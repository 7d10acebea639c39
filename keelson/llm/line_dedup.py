"""Near-duplicate lines by a segment-partition edit join, with column functions only.

Lines within ``k`` edits of each other share at least one of ``k + 1`` segments unchanged. Each line is
indexed by its segments, and looks up the substrings of its own that could be a segment of an equally long
or up to ``k`` characters shorter line; few start places qualify. Lines that meet at a key are compared by
edit distance, of which only the band within ``k`` of the diagonal is filled in.

Lines that share a key are first compared with one of them, the key's lead. Those it links are one class
already, so the second comparison takes only lines of different classes. Of these, it takes only lines that
leave the lead's text at about the same place, from the start and from the end: thousands of variants of one
line, each with a word changed somewhere, are not compared with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.graph import connected_components
from keelson.llm.scratch import cut, small, text_table


# Letters that are counted to tell lines apart before their texts are fetched: an edit changes two counts by one.
COUNTED = "etaoinshrdlu"
# A line that holds more than white space.
FILLED = r"[^\x20\x09-\x0D]"


def _substring_hash(k: int, less: int, i: int, shift: int) -> str:
    """Hash of what stands in this line, moved by ``shift``, where segment ``i`` of a line that is ``less``
    characters shorter stands. The last segments of a line are the longer ones."""
    size, longer = f"((n - {less}) div {k + 1})", f"((n - {less}) % {k + 1})"
    start = f"int({size} * {i} + greatest(0, {longer} - {k + 1 - i}) + {shift})"
    return f"xxhash64(n - {less}, {i}, substring(wide, 4 * {start} + 1, 4 * int({size} + if({longer} >= {k + 1 - i}, 1, 0))))"


def segment_keys(k: int) -> str:
    """All keys of a line of ``n`` characters: ``(own, key)`` for its segments and its look-ups. ``wide`` is the
    line in four bytes a character, where a place is found without reading what stands before it."""
    keys = []
    for less in range(k + 1):
        for i in range(k + 1):
            # Edits before the segment move it by at most i, those after it by at most k - i.
            for shift in range(max(-i, less - (k - i)), min(i, less + (k - i)) + 1):
                own = str(not less and not shift).lower()
                keys.append(f"named_struct('own', {own}, 'key', {_substring_hash(k, less, i, shift)})")
    return f"array({', '.join(keys)})"


def _texts(pairs: DataFrame, lines: DataFrame, a: str, b: str) -> DataFrame:
    """The materialised ``pairs`` of line ids in columns ``a`` and ``b``, with the lines as ``x`` and ``y``."""
    ids = cut(pairs.select(F.col(a).alias("line_id")).union(pairs.select(b)).distinct())
    texts = cut(lines.join(small(ids), "line_id", "left_semi").groupBy("line_id").agg(F.first("line").alias("line")))
    return (pairs.join(texts.select(F.col("line_id").alias(a), F.col("line").alias("x")), a)
            .join(texts.select(F.col("line_id").alias(b), F.col("line").alias("y")), b))


def _common_start(x: str, y: str) -> str:
    """How many characters ``x`` and ``y``, of which the shorter has ``most``, share at their start, by bisection."""
    steps = ", ".join(str(1 << i) for i in range(30, -1, -1))
    return (f"aggregate(array({steps}), 0, (p, s) -> "
            f"if(p + s <= most and substring({x}, p + 1, s) = substring({y}, p + 1, s), p + s, p))")


def _reach(k: int, x: str, y: str, same: str) -> str:
    """Where at the latest another line may leave ``y`` for the first time, if it is within ``k`` edits of
    ``x``, which leaves ``y`` after ``same`` characters.

    As long as the other line equals ``y``, each start of ``x`` is within ``k`` edits of a start of ``y``. The
    first tried length for which there is none gives the answer.
    """
    tries = []
    for size in (6 * k, 12 * k, 24 * k, 48 * k):
        starts = " and ".join(f"levenshtein(substring({x}, {same} + 1, {size}), substring({y}, {same} + 1, {size + more}), {k}) < 0"
                              for more in range(-k, k + 1))
        tries.append(f"when {same} + {size} <= char_length({x}) and {starts} then {same} + {size + k}")
    return f"case {' '.join(tries)} else char_length({x}) + {k} end"


def _compared_with_lead(pairs: DataFrame, lines: DataFrame, k: int) -> DataFrame:
    """``(lead, line_id, near, size, head, head_reach, tail, tail_reach)``: whether the two are within ``k`` edits,
    the lead's length, how many characters they share at the start and at the end, the reach of either, and
    the line's letter counts."""
    full = _texts(pairs, lines, "lead", "line_id").withColumns({
        "size": F.char_length("x"), "most": F.least(F.char_length("x"), F.char_length("y")),
        "back_x": F.reverse("x"), "back_y": F.reverse("y")})
    full = full.withColumns({"head": F.expr(_common_start("x", "y")), "tail": F.expr(_common_start("back_x", "back_y"))})
    return cut(full.select(
        "lead", "line_id", (F.levenshtein("x", "y", k) >= 0).alias("near"), "size",
        "head", F.expr(_reach(k, "y", "x", "head")).alias("head_reach"),
        "tail", F.expr(_reach(k, "back_y", "back_x", "tail")).alias("tail_reach"),
        *((F.char_length("y") - F.char_length(F.replace("y", F.lit(c)))).alias(f"n_{c}") for c in COUNTED)))


def _pairs_of_classes(placed: DataFrame, k: int) -> DataFrame:
    """``(low, high)``: lines of different classes that share a lead and may be near each other.

    Two near lines leave the lead at about the same place, seen from the start and from the end. Places
    are parted into at most 65 cells by the line's length, and a line looks up the cells within its reach.
    """
    width = "greatest(16, size div 64)"
    at = placed.withColumn("cell", F.expr(f"head div {width}"))
    upto = placed.withColumn("cell", F.expr(f"explode(sequence(head div {width}, least(head_reach, size) div {width}))"))
    names = ["line_id", "component", "own", "head", "head_reach", "tail", "tail_reach", *(f"n_{c}" for c in COUNTED)]
    other = at.select("lead", "cell", *(F.col(c).alias(f"{c}_2") for c in names))
    counts = " + ".join(f"abs(n_{c} - n_{c}_2)" for c in COUNTED)
    return (upto.join(other, ["lead", "cell"])
            .where("component <> component_2 and (own or own_2) and head_2 between head and head_reach")
            .where("if(tail <= tail_2, tail_2 <= tail_reach, tail <= tail_reach_2)")
            .where(f"{counts} <= {2 * k}")
            .select(F.least("line_id", "line_id_2").alias("low"), F.greatest("line_id", "line_id_2").alias("high")).distinct())


def _filled_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, line_no, line, line_id)`` of all lines with more than white space."""
    return (docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(F.col(text_col).cast("string"), "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(FILLED)).withColumn("line_id", F.xxhash64("line")))


def _linked(lines: DataFrame, max_edits: int, min_chars: int) -> tuple[DataFrame, DataFrame]:
    """The classes of different lines, as ``connected_components`` gives them, and the links that make them."""
    if not max_edits < min_chars or not 0 < max_edits <= 20:
        raise ValueError("max_edits must be from 1 to 20 and below min_chars")
    long_lines = lines.withColumn("n", F.char_length("line")).where(f"n >= {min_chars}")
    wide = long_lines.select("line_id", "n", F.encode("line", "UTF-32").alias("wide"))
    keys = wide.select("line_id", F.expr(f"inline({segment_keys(max_edits)})"))

    shared = cut(keys.groupBy("key").agg(F.min(F.when(F.col("own"), F.col("line_id"))).alias("lead"),
                                         F.min("line_id").alias("lo"), F.max("line_id").alias("hi"))
                 .where("lead is not null and lo < hi").select("key", "lead"))
    met = cut(keys.join(small(shared), "key").where("lead <> line_id").groupBy("key", "lead", "line_id").agg(F.max("own").alias("own")))
    compared = _compared_with_lead(cut(met.select("lead", "line_id").distinct()), long_lines, max_edits)

    # What is left: keys whose lines are not yet all in one class. Their leads have met every line already.
    groups = connected_components(compared.where("near").select("lead", "line_id"))
    classes = groups.withColumnRenamed("node", "line_id")
    placed = met.join(classes, "line_id", "left").withColumn("component", F.coalesce("component", "line_id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    placed = placed.join(mixed.select("key"), "key", "left_semi").groupBy("lead", "line_id", "component").agg(F.max("own").alias("own"))
    rest = cut(_pairs_of_classes(cut(placed.join(compared.drop("near"), ["lead", "line_id"])), max_edits))
    more = cut(_texts(rest, long_lines, "low", "high").where(F.levenshtein("x", "y", max_edits) >= 0).select("low", "high"))
    return connected_components(groups.union(more)), compared.where("near").select("lead", "line_id").union(more)


def line_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = 2,
                 min_chars: int = 24) -> DataFrame:
    """``(doc_id, line_no, first_doc_id, first_line_no, repeated)`` for every line of ``docs`` with more
    than white space.

    Lines are parted by newlines and counted from 0. Two lines of at least ``min_chars`` characters link
    within ``max_edits`` edits, shorter ones only if equal. ``first_*`` is the smallest place, by document
    and line, among all lines that links reach, and ``repeated`` is true for every other line.

    Lines are told apart by a 64-bit hash. Null and empty texts have no lines. Rows with a null id come
    first in order. Repeated rows count as one.
    """
    lines = _filled_lines(docs, id_col, text_col)
    groups = _linked(lines, max_edits, min_chars)[0]
    rows = (lines.select("doc_id", "line_no", "line_id").join(small(groups), F.col("line_id") == F.col("node"), "left")
            .select("doc_id", "line_no", F.coalesce("component", "line_id").alias("class")))
    rows = cut(rows)
    place = F.struct("doc_id", "line_no")
    heads = cut(rows.groupBy("class").agg(F.min(place).alias("head"), F.max(place).alias("last")).where("head <> last").select("class", "head"))
    return (rows.join(small(heads), "class", "left").withColumn("head", F.coalesce("head", place))
            .select("doc_id", "line_no", F.col("head.doc_id").alias("first_doc_id"), F.col("head.line_no").alias("first_line_no"),
                    (F.col("head") != place).alias("repeated")).distinct())


def _near_kept_lines(lines: DataFrame, groups: DataFrame, links: DataFrame, k: int) -> DataFrame:
    """``line_id`` of lines within ``k`` edits of another line that is not among them.

    The first line of each class stays, and what is near it goes. Of the others a line goes if it has a link
    to one that stays, where the smaller id decides first.
    """
    members = cut(groups.toDF("line_id", "class").union(groups.select("component", "component").distinct()))
    heads = cut(lines.join(small(members), "line_id").groupBy("class").agg(F.min_by("line_id", F.struct("doc_id", "line_no")).alias("head")))
    pairs = cut(members.join(small(heads), "class").where("line_id <> head").select("head", "line_id"))
    compared = cut(_texts(pairs, lines, "head", "line_id").select("line_id", (F.levenshtein("x", "y", k) >= 0).alias("near")))
    gone, far = compared.where("near").select("line_id"), compared.where("not near").select("line_id")
    a, b = (F.col(c) for c in links.columns)
    left = cut(links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).distinct()
               .join(far.toDF("low"), "low", "left_semi").join(far.toDF("high"), "high", "left_semi"))
    while left.take(1):
        stay = left.select("low").distinct().join(left.select(F.col("high").alias("low")), "low", "left_anti")
        out = cut(left.join(stay, "low", "left_semi").select("high").distinct())
        gone = gone.union(out)
        left = cut(left.join(out, "high", "left_anti").join(out.toDF("low"), "low", "left_anti"))
    return cut(gone)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = 2,
                        min_chars: int = 24) -> DataFrame:
    """``docs`` without the lines that equal an earlier line or are within ``max_edits`` edits of a line that
    stays. A class of ``line_classes`` can link lines that are far apart, so several of its lines may stay,
    the first always. Lines shorter than ``min_chars`` stay, as they often carry structure. Texts that lose
    all their filled lines are left out; texts that had none stay. All columns are kept."""
    filled = _filled_lines(docs, id_col, text_col).where(F.char_length("line") >= min_chars)
    near = _near_kept_lines(filled, *_linked(filled, max_edits, min_chars), max_edits)
    places, place = cut(filled.select("doc_id", "line_no", "line_id")), F.struct("doc_id", "line_no")
    equal = cut(places.groupBy("line_id").agg(F.min(place).alias("head"), F.max(place).alias("last")).where("head <> last").select("line_id", "head"))
    repeated = (places.join(small(equal), "line_id", "left").join(small(near.withColumn("near", F.lit(True))), "line_id", "left")
                .where(F.col("near") | (F.col("head") != place))
                .groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("line_no").alias("gone")))
    # Each document travels as one struct, so that its columns may have any names.
    doc, gone = F.col("doc"), F.col("gone")
    lines = F.split(doc[text_col].cast("string"), "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: (F.char_length(line) < min_chars) | ~F.array_contains(gone, i)), "\n")
    joined = docs.select(F.struct("*").alias("doc")).join(cut(repeated), doc[id_col].eqNullSafe(F.col("of")), "left")
    return (joined.where(gone.isNull() | kept.rlike(FILLED))
            .select(doc.withField(text_col, F.when(gone.isNull(), doc[text_col]).otherwise(kept)).alias("doc")).select("doc.*"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of every line of every document."""
    return line_classes(text_table(spark, tables_dir, "documents"))
