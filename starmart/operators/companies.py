"""Grouping differently written production company names.

The fixed tag-cutting rule removes distribution tags; variants beyond it (letter
case, accents, punctuation, a bracketed or parenthesised country, legal-form words
such as "Inc." or "Ltd.") still split one company into several names. A company
key folds all of these, and names sharing a key form one cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import clean_company, match_key

# Legal-form words dropped from the end of a company key.
LEGAL_FORMS = ["inc", "incorporated", "ltd", "limited", "llc", "co", "corp", "corporation",
               "company", "gmbh", "sa", "srl", "plc", "pvt"]


def company_key(c: str = "production_company") -> F.Column:
    """A loose key of a company name: tags cut, parentheses dropped, folded, legal forms removed."""
    base = clean_company(c)
    no_paren = F.regexp_replace(base, r"\s*[\(\[][^\)\]]*[\)\]]\s*$", "")
    words = match_key(no_paren)
    legal = "|".join(LEGAL_FORMS)
    key = F.trim(F.regexp_replace(words, rf"(\s+({legal}))+$", ""))
    return F.when(key == "", F.trim(base)).otherwise(key)  # names of signs alone, such as "???"


def company_variant_clusters(details: DataFrame) -> DataFrame:
    """One row per company name variant with its cluster key, cluster size and title counts.

    Output: cluster_key, production_company (as written), titles (rows of the feed
    with that spelling), variants (distinct spellings in the cluster) and
    cluster_titles (rows of the whole cluster). Clusters of one spelling are kept.
    """
    per_name = (details.where(F.col("production_company").isNotNull())
                .groupBy("production_company").agg(F.count(F.lit(1)).cast("long").alias("titles"))
                .withColumn("cluster_key", company_key()))
    per_key = per_name.groupBy("cluster_key").agg(
        F.count(F.lit(1)).cast("long").alias("variants"),
        F.sum("titles").cast("long").alias("cluster_titles"))
    return (per_name.join(per_key, "cluster_key")
            .select("cluster_key", "production_company", "titles", "variants", "cluster_titles")
            .orderBy(F.col("cluster_titles").desc(), "cluster_key", "production_company"))
