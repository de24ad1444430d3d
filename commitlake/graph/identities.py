"""Author identity resolution: emails connected through shared names are treated as one person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.graph.components import connected_components
from commitlake.operators.lookup import LookupTable
from commitlake.scratch import materialize

# Lowercase placeholder names shared by unrelated authors.
ANONYMOUS_NAMES = ("", "root", "unknown")


def resolve_author_identities(commits_df: DataFrame) -> DataFrame:
    """Return each email with its identity's canonical (smallest) email, email count and commit count."""
    authors_df = commits_df.selectExpr(
        "lower(trim(author_email)) AS author_email", "lower(trim(author_name)) AS name"
    )
    aliases_df = materialize(
        authors_df.filter("author_email != ''").groupBy("author_email", "name").count()
    )

    # Link all emails that share a name to one hub email, so the edge count is linear rather than quadratic.
    named_aliases_df = aliases_df.filter(~F.col("name").isin(*ANONYMOUS_NAMES))
    hubs_df = named_aliases_df.groupBy("name").agg(
        F.min("author_email").alias("b"), F.count("*").alias("emails")
    )
    edges_df = LookupTable(hubs_df, ["name"], load="emails").attach_to(
        named_aliases_df.withColumnRenamed("author_email", "a"), salt=["a"]
    )

    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "author_email"
    )
    commit_counts_df = aliases_df.groupBy("author_email").agg(
        F.sum("count").alias("commits")
    )
    members_df = materialize(
        commit_counts_df.join(components_df, "author_email", "left").withColumn(
            "component", F.coalesce("component", "author_email")
        )
    )
    identities_df = members_df.groupBy("component").agg(
        F.min("author_email").alias("identity_email"),
        F.count("*").alias("identity_emails"),
        F.sum("commits").alias("identity_commits"),
    )
    enriched_df = LookupTable(
        identities_df, ["component"], load="identity_emails"
    ).attach_to(members_df, salt=["author_email"])
    return enriched_df.drop("commits", "component")
