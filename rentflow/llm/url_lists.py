"""URL filtering by dated lists: every capture meets the entries of its time.

List entries are dated additions and removals of a domain.  They become
validity intervals, and each capture is joined to the intervals that were
active when it was fetched, for its host and every parent domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentflow.operators.common import checked_broadcast


def host(url: Column | str) -> Column:
    """Lower-case host of a URL without user, port or final dot; NULL if it has none."""
    url = F.col(url) if isinstance(url, str) else url
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?::[0-9]*)?(?:[/?#]|$)", 1))
    return F.when(found != "", found)


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``(list, domain, verdict, active_from, active_until)`` of dated entries.

    ``entries`` has ``list``, ``domain``, ``verdict`` ("block" or "allow"),
    ``change`` ("add" or "remove") and ``changed_at``.  An addition holds until
    the domain's next change on the same list (NULL: still active); the end is
    exclusive.  Of several changes at one moment a removal counts last.  Rows
    with a NULL list, domain or time are ignored, repeats are harmless.
    """
    order = Window.partitionBy("list", "domain").orderBy("changed_at", "change", "verdict")
    return (entries.where("list IS NOT NULL AND domain IS NOT NULL AND changed_at IS NOT NULL")
                   .select("list", F.lower("domain").alias("domain"), "verdict", "change", "changed_at").distinct()
                   .withColumn("active_until", F.lead("changed_at").over(order))
                   .where("change = 'add' AND (active_until IS NULL OR active_until > changed_at)")
                   .select("list", "domain", "verdict", F.col("changed_at").alias("active_from"), "active_until"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with the verdict of the lists at its fetch time.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``.  Adds ``verdict``
    ("block", "allow" or "none"), the deciding ``domain`` and ``list``.  The
    most specific domain decides; on one domain "allow" outranks "block", then
    the first list by name.  Captures without a host or time match nothing.
    Repeated captures each keep their row.
    """
    keys = ["page_id", "url", "fetched_at"]
    # The host and its parents: a.b.c gives a.b.c, b.c and c.
    labels = F.split(F.coalesce(host("url"), F.lit("")), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    # Repeated captures are judged once; the final grouping reuses this one's partitioning.
    asked = (captures.groupBy(*keys).agg(F.count("*").cast("int").alias("copies"))
                     .select(*keys, "copies", F.posexplode(domains).alias("level", "asked_domain")))
    active = ((F.col("asked_domain") == F.col("domain")) & (F.col("fetched_at") >= F.col("active_from"))
              & (F.col("active_until").isNull() | (F.col("fetched_at") < F.col("active_until"))))
    hit = F.when(F.col("list").isNotNull(), F.struct("level", "verdict", "list", "domain"))
    return (asked.join(checked_broadcast(validity(entries)), active, "left")
                 .groupBy(*keys, "copies").agg(F.min(hit).alias("hit"))
                 .select(*keys, F.coalesce("hit.verdict", F.lit("none")).alias("verdict"),
                         F.col("hit.domain").alias("domain"), F.col("hit.list").alias("list"),
                         F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy"))
