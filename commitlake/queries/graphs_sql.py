"""DuckDB reference SQL for the queries in ``graphs``. Computes full transitive closures, so only suits small tables."""

_COMMITS_CTE = """
commits AS (
    SELECT source_repository, sha AS commit_sha, record_id AS id, [parent.sha FOR parent IN parents] AS parents
    FROM commit_docs WHERE sha NOTNULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY source_repository, sha)),
edges AS (
    SELECT entry.id AS child, parent.id AS parent, position
    FROM (SELECT *, unnest(parents) AS named, generate_subscripts(parents, 1) AS position FROM commits) entry
    JOIN commits parent
        ON parent.commit_sha = named AND parent.source_repository IS NOT DISTINCT FROM entry.source_repository)"""

MISSING_PARENTS = """
SELECT parent.sha AS parent_sha, count(DISTINCT sha) AS children, min(sha) AS first_child
FROM (SELECT sha, unnest(parents) AS parent FROM commit_docs WHERE sha NOTNULL)
WHERE parent.sha NOT IN (SELECT sha FROM commit_docs WHERE sha NOTNULL) GROUP BY ALL"""

HISTORY_DEPTH = f"""
WITH RECURSIVE {_COMMITS_CTE},
walks(origin, reached) AS (
    SELECT id, id FROM commits
    UNION SELECT origin, parent FROM walks JOIN edges ON child = reached AND position = 1),
ends AS (
    SELECT origin, count(*) - 1 AS depth,
        max(reached) FILTER (reached NOT IN (SELECT child FROM edges WHERE position = 1)) AS root_id
    FROM walks GROUP BY origin)
SELECT own.source_repository, own.commit_sha, root.commit_sha AS root_sha,
    if(root_id ISNULL, NULL, depth) AS depth,
    if(root_id ISNULL, NULL, ifnull(len(root.parents) = 0, false)) AS complete
FROM commits own JOIN ends ON origin = own.id LEFT JOIN commits root ON root.id = root_id"""

MERGE_SIZES = f"""
WITH RECURSIVE {_COMMITS_CTE},
merges AS (FROM commits WHERE len(parents) > 1),
walks(origin, from_first, reached) AS (
    SELECT child, position = 1, parent FROM edges JOIN merges ON id = child
    UNION SELECT origin, from_first, parent FROM walks JOIN edges ON child = reached),
brought_in AS (SELECT origin, reached FROM walks GROUP BY ALL HAVING NOT bool_or(from_first))
SELECT source_repository, commit_sha, len(parents) AS num_parents, count(reached) AS commits_brought_in
FROM merges LEFT JOIN brought_in ON origin = id GROUP BY ALL"""

AUTHOR_IDENTITIES = """
WITH RECURSIVE people AS (
    SELECT lower(trim(author_email, ' ')) AS email, lower(trim(author_name, ' ')) AS name, count(*) AS commits
    FROM commit_rows WHERE email != '' GROUP BY ALL),
links AS (
    SELECT DISTINCT one.email, other.email AS linked
    FROM people one JOIN people other USING (name) WHERE name NOT IN ('', 'root', 'unknown')),
connected(author_email, email) AS (
    SELECT email, email FROM people
    UNION SELECT author_email, linked FROM connected JOIN links USING (email))
SELECT author_email, min(email) AS identity_email, count(DISTINCT email) AS identity_emails,
    sum(commits)::BIGINT AS identity_commits
FROM connected JOIN people USING (email) GROUP BY author_email"""
