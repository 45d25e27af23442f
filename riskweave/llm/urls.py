"""URL filter: curated rules, and a tree of path templates for all other urls.

For every host the paths of its pages form a tree.  Segments that vary become
wildcards, and sibling branches whose labelled pages look alike are merged.  A
template is rejected if most of its labelled pages are bad, smoothed so that a
few labels do not decide.  Labels are the urls on which a curated rule decides,
and the known quality of the documents that the urls name by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.common import broadcast_up_to, read_table, reliable

#: Host, start of the path, verdict.  A rule holds for subdomains too, and the longest wins.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: Levels of the tree; a longer path ends with one segment that holds all the rest.
DEPTH = 32
#: A node with more different children has a variable segment below it.
MOST_CHILDREN = 50
#: Labels that every template is taken to have beforehand, and the share of good ones in them.
PRIOR_LABELS, PRIOR_GOOD = 4.0, 0.9
#: Branches are alike if the test statistic of their shares of good labels, squared, is no larger.
ALIKE = 4.0
REJECT_BELOW = 0.5
BROADCAST_TEMPLATES = 200_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for a null or a text without ``://``."""
    found = F.coalesce(url, F.lit(""))
    part = lambda k: F.regexp_extract(found, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", k)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def deciding_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest rule that fits, as ``(rule, verdict)``; null if none does."""
    def fits(rule: tuple[str, str, str]) -> Column:
        return ((host == rule[0]) | F.endswith(host, F.lit("." + rule[0]))) & F.startswith(path, F.lit(rule[1]))
    longest = sorted(rules, key=lambda rule: -len(rule[0] + rule[1]))
    struct = lambda rule: F.struct(F.lit(rule[0] + rule[1]).alias("rule"), F.lit(rule[2]).alias("verdict"))
    return F.coalesce(*[F.when(fits(rule), struct(rule)) for rule in longest])


def plain_template(path: Column) -> Column:
    """The path's segments, with a wildcard for each that has a digit."""
    segments = F.transform(F.filter(F.split(path, "/"), lambda s: s != ""),
                           lambda s: F.when(F.rlike(s, F.lit("[0-9]")), F.lit("*")).otherwise(s))
    rest = F.array_join(F.slice(segments, F.lit(DEPTH), F.greatest(F.size(segments), F.lit(1))), "/")
    return F.when(F.size(segments) > DEPTH, F.concat(F.slice(segments, 1, DEPTH - 1), F.array(rest))).otherwise(segments)


def purity(good: Column, bad: Column) -> Column:
    return (good + PRIOR_LABELS * PRIOR_GOOD) / (good + bad + PRIOR_LABELS)


def path_templates(labelled: DataFrame) -> DataFrame:
    """``(host, plain, template, purity)`` for every kind of path of every host.

    ``labelled`` has ``host``, ``plain`` (see ``plain_template``) and
    ``verdict``, null where nothing is known.  Only counts for each kind of
    path are shuffled, so a host with very many pages is no heavier than others.
    """
    kinds = reliable(labelled.groupBy("host", "plain").agg(
        F.count_if(F.col("verdict") == "allow").alias("good"), F.count_if(F.col("verdict") == "block").alias("bad")))
    tree = kinds.withColumn("template", F.array().cast("array<string>"))
    for level in range(kinds.agg(F.max(F.size("plain"))).first()[0] or 0):
        segment = F.get("plain", F.lit(level))
        varied = tree.groupBy("host", "template").agg((F.count_distinct(segment) > MOST_CHILDREN).alias("varied"))
        step = F.when(segment.isNull(), F.array().cast("array<string>")).when(
            F.col("varied"), F.array(F.lit("*"))).otherwise(F.array(segment))
        tree = reliable(tree.join(varied, ["host", "template"]).withColumn("template", F.concat("template", step)).drop("varied"))

    counted = tree.groupBy("host", "template").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    # Siblings differ in their last named segment.  Those with labels are merged, but for
    # each whose share of good ones differs from that of all its siblings by more than chance.
    named = F.size("template") - F.coalesce(F.array_position(F.transform(
        F.reverse("template"), lambda s: s != "*"), True), F.lit(0)) + 1
    counted = reliable(counted.withColumn("named", named).withColumns({
        "labels": F.col("good") + F.col("bad"),
        "open": F.transform("template", lambda s, i: F.when(i + 1 == F.col("named"), F.lit("*")).otherwise(s))}))
    family = counted.groupBy("host", "open").agg(F.sum("good").alias("all_good"), F.sum("labels").alias("all_labels"))
    others = F.col("all_labels") - F.col("labels")
    apart = F.col("good") / F.col("labels") - (F.col("all_good") - F.col("good")) / others
    chance = F.col("all_good") / F.col("all_labels")
    chance = chance * (1 - chance) * (1 / F.col("labels") + 1 / others)
    alike = F.when((F.col("labels") > 0) & (others > 0), apart * apart <= ALIKE * chance).otherwise(F.col("labels") > 0)
    counted = counted.join(family, ["host", "open"]).withColumn("shown", F.when(alike, F.col("open")).otherwise(F.col("template")))
    merged = counted.groupBy("host", "shown").agg(purity(F.sum("good"), F.sum("bad")).alias("purity"))
    judged = counted.select("host", "template", "shown").join(merged, ["host", "shown"])
    return tree.select("host", "plain", "template").join(judged, ["host", "template"]).select(
        "host", "plain", F.concat(F.lit("/"), F.array_join("shown", "/")).alias("template"), "purity")


def with_known_quality(pages: DataFrame, labels: DataFrame, url: str = "url") -> DataFrame:
    """Add ``known_good``: the label of the document whose number ends the url's path; null without one.

    A document is good if all its labels call it neither poor nor toxic.
    """
    number = F.regexp_extract(host_and_path(F.col(url))[1], r"/0*([0-9]+)(?:\.[a-zA-Z]+)?/?$", 1)
    # Urls without a number stand for themselves, so that they do not meet in one task.
    pages = pages.withColumn("__document", F.when(number != "", number).otherwise(F.col(url)))
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = labels.groupBy(F.col("doc_id").cast("string").alias("__document")).agg(F.bool_and(good).alias("known_good"))
    return pages.drop("known_good").join(known, "__document", "left").drop("__document")


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple = RULES, known: str | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to every row.

    The verdict is that of the longest curated rule that fits, else ``block``
    for a template of low purity and ``allow`` for all others.  Null urls and
    texts without ``://`` have an empty host and path, and are allowed for want
    of evidence.  Repeated rows are judged alike.  The templates also learn from
    the column ``known``, if given: whether a page is good, null if unknown.
    """
    host, path = host_and_path(F.col(url))
    pages = pages.drop("template", "purity").withColumns({"host": host, "path": path}).withColumn(
        "__rule", deciding_rule(F.col("host"), F.col("path"), rules)).withColumn("__plain", plain_template(F.col("path")))
    label = F.col("__rule.verdict")
    if known:
        label = F.coalesce(label, F.when(F.col(known), "allow").when(~F.col(known), "block"))
    templates = reliable(path_templates(pages.select("host", F.col("__plain").alias("plain"), label.alias("verdict"))))
    templates = broadcast_up_to(templates.withColumnRenamed("plain", "__plain"), BROADCAST_TEMPLATES)
    learned = F.when(F.col("purity") < REJECT_BELOW, F.lit("block")).otherwise(F.lit("allow"))
    return pages.join(templates, ["host", "__plain"], "left").withColumns({
        "rule": F.col("__rule.rule"), "verdict": F.coalesce("__rule.verdict", learned)}).drop("__rule", "__plain")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages may be used, judged by their urls and by what is known of the documents there?"""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    pages = with_known_quality(pages, read_table(spark, data_dir, "labels"))
    return judge_urls(pages, known="known_good").select("page_id", "host", "path", "rule", "verdict", "template", "purity")
