"""Licences of files: notices matched to templates, and inheritance down the folder tree.

Whole licence files, their paragraphs, and every sentence that speaks of a licence are compared with licence
templates by the cosine of sparse TF-IDF vectors. A licence file speaks for its folder; a file without a
notice of its own takes the licence of the nearest folder above it that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.llm.licence_texts import TEMPLATES
from pathlens.sources.store import checkpointed

#: What a passage must hold to be compared at all; every template holds one of these.
CUE = r"(?i)licen[cs]|copyright|rights reserved|permission|redistribution and use|public domain|spdx"
#: Sentences end at line breaks and at full stops; paragraphs at blank lines.
SENTENCE = r"\R|(?<=[.!?])\x20+(?=[A-Z])"
PARAGRAPH = r"\R[\x20\t]*\R"
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"


def licence_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TEMPLATES, "licence string, text string")


def _terms(texts: DataFrame, key: str) -> DataFrame:
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    return texts.select(key, words.alias("term")).groupBy(key, "term").agg(F.count("*").alias("tf"))


def match_passages(passages: DataFrame, templates: DataFrame, min_cosine: float) -> DataFrame:
    """The best template of each passage, where its cosine is ``min_cosine`` or more.

    ``passages``: ``passage`` (key), ``text``. A term weighs less the more templates hold it, and one that no
    template holds weighs as much as one that a single template holds. As the weights do not depend on the
    passages, each is scored where it lies: its terms are never shuffled when rows are dealt by ``passage``.
    Equal cosines go to the licence that is first by name. Returns ``passage``, ``licence``, ``cosine``.
    """
    spark = passages.sparkSession
    known = [(k, r["licence"], r["text"]) for k, r in enumerate(templates.orderBy("licence", "text").collect())]
    listed = spark.createDataFrame(known, "template int, licence string, text string")
    tf = _terms(listed, "template")
    rare = F.log(F.lit(float(len(known) + 1)) / (F.count("*") + 1)) + 1
    weighted = tf.join(tf.groupBy("term").agg(rare.alias("idf")), "term").withColumn("w", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    # One row for each term of the templates, with its share in each of them.
    vocabulary = weighted.join(norms, "template").groupBy("term").agg(
        F.first("idf").alias("idf"), F.map_from_entries(F.collect_list(F.struct("template", F.col("w") / F.col("norm")))).alias("in")
    )
    shares = F.transform(F.sequence(F.lit(0), F.lit(len(known) - 1)), lambda k: F.coalesce(F.try_element_at("in", k), F.lit(0.0)))
    vocabulary = checkpointed(vocabulary.select("term", "idf", shares.alias("shares")))
    single = F.lit(1.0) + F.log(F.lit((len(known) + 1) / 2))
    terms = _terms(passages, "passage").join(F.broadcast(vocabulary), "term", "left").withColumn(
        "w", F.col("tf") * F.coalesce("idf", single)
    )
    sums = [F.coalesce(F.sum(F.col("w") * F.get("shares", F.lit(k))), F.lit(0.0)) for k in range(len(known))]
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")))
    names = F.array(*[F.lit(licence) for _, licence, _ in known])
    scored = terms.groupBy("passage").agg(F.array(*sums).alias("dots"), norm.alias("norm")).withColumn(
        "cosine", F.round(F.array_max("dots") / F.col("norm"), 9)
    )
    return scored.where(F.col("cosine") >= min_cosine).select(
        "passage", F.get(names, F.array_position("dots", F.array_max("dots")).cast("int") - 1).alias("licence"), "cosine"
    )


def folder(path: Column) -> Column:
    """The folder of a path, without a trailing slash; the top folder is the empty string."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _notices(text: Column, is_licence: Column) -> Column:
    """What to compare of a text, as structs of ``level`` and ``text``: whole files come first, sentences last."""
    def parts(level: int, found: Column) -> Column:
        speaking = F.filter(found, lambda x: F.regexp_like(x, F.lit(CUE)))
        return F.transform(F.array_distinct(speaking), lambda x: F.struct(F.lit(level).alias("level"), x.alias("text")))

    sentences = parts(2, F.split(text, SENTENCE))
    whole = F.concat(parts(0, F.array(text)), parts(1, F.split(text, PARAGRAPH)), sentences)
    return F.when(F.regexp_like(text, F.lit(CUE)), F.when(is_licence, whole).otherwise(sentences))


def detect_licences(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.7, min_whole: float = 0.9,
    path_col: str = "path", text_col: str = "text",
) -> DataFrame:
    """The licence of every file, its own or inherited.

    One row per row of ``files``: ``path_col``, ``licence``, ``cosine``, ``origin`` ("notice",
    "folder" or NULL when there is none) and ``licence_folder``. In a licence file the whole text counts
    (from a cosine of ``min_whole``) before its paragraphs and these before sentences; of several notices
    the one nearest to a template counts. A NULL path lies in the top folder; a NULL or empty text has no
    notice. Very long texts are read whole. Other columns are not read; an empty table gives an empty result.
    """
    spark = files.sparkSession
    templates = templates if templates is not None else licence_templates(spark)
    path, text = F.coalesce(F.col(path_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    is_licence = F.regexp_like(path, F.lit(LICENCE_FILE))
    rows = checkpointed(files.select(
        F.monotonically_increasing_id().alias("row"), F.col(path_col).alias("path"),
        folder(path).alias("folder"), is_licence.alias("is_licence"), _notices(text, is_licence).alias("notices"),
    ))
    found = rows.select("row", F.explode("notices").alias("notice")).select(
        "row", "notice.level", "notice.text", F.xxhash64("notice.text").alias("passage")
    )
    # Hashed once more, so that different texts do not share a passage.
    found = found.withColumn("passage", F.struct("passage", F.hash("text").alias("check")))
    best = match_passages(found.groupBy("passage").agg(F.first("text").alias("text")), templates, min_cosine)
    near = (F.col("level") > 0) | (F.col("cosine") >= min_whole)
    own = found.select("row", "level", "passage").join(best, "passage").where(near).groupBy("row").agg(
        F.min(F.struct("level", (-F.col("cosine")).alias("less"), F.col("licence"))).alias("own")
    )
    rows = checkpointed(rows.drop("notices").join(own, "row", "left"))

    speaking = rows.where("is_licence and own is not null").groupBy(F.col("folder").alias("above")).agg(
        F.min("own").alias("inherited")
    )
    # Folders, not files, are joined with the folders above them.
    parts = F.split("folder", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/")
    )
    nearest = (
        rows.select("folder").distinct()
        .select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(speaking, "above")
        .groupBy("folder")
        .agg(F.max_by(F.struct("inherited", "above"), F.length("above")).alias("nearest"))
    )
    mine = F.col("own").isNotNull()
    theirs = F.col("nearest").isNotNull()
    return rows.join(nearest, "folder", "left").select(
        F.col("path").alias(path_col),
        F.coalesce("own.licence", "nearest.inherited.licence").alias("licence"),
        (-F.coalesce("own.less", "nearest.inherited.less")).alias("cosine"),
        F.when(mine, "notice").when(theirs, "folder").alias("origin"),
        F.when(~mine, F.col("nearest.above")).alias("licence_folder"),
    )
