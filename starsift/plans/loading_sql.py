"""DuckDB SQL reference queries for the jobs that ingest review lines."""

_TEXT_FIELDS = (
    "asin",
    "reviewerID",
    "reviewerName",
    "summary",
    "reviewText",
    "reviewTime",
)
_INTEGER_OR_NULL = "('NULL', 'BIGINT', 'UBIGINT')"

VALID_REVIEW_LINES = f"""
SELECT line_id, doc ->> '_id' AS _id, {", ".join(f"doc ->> '{name}' AS {name}" for name in _TEXT_FIELDS)},
       TRY_CAST(doc -> 'helpful' AS BIGINT[]) AS helpful,
       TRY_CAST(doc ->> 'overall' AS DOUBLE) AS overall,
       TRY_CAST(doc ->> 'unixReviewTime' AS BIGINT) AS unixReviewTime
FROM (SELECT line_id, (CASE WHEN json_valid(line) THEN line ELSE 'null' END)::JSON AS doc FROM review_lines)
WHERE json_type(doc, '$._id') = 'VARCHAR'
  AND {" AND ".join(f"coalesce(json_type(doc, '$.{name}'), 'NULL') IN ('NULL', 'VARCHAR')" for name in _TEXT_FIELDS)}
  AND coalesce(json_type(doc, '$.overall'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND coalesce(json_type(doc, '$.unixReviewTime'), 'NULL') IN {_INTEGER_OR_NULL}
  AND coalesce(json_type(doc, '$.helpful'), 'NULL') IN ('NULL', 'ARRAY')
  AND len(list_filter(json_type(doc, '$.helpful[*]'), lambda kind: kind NOT IN {_INTEGER_OR_NULL})) = 0"""

LATEST_REVIEW_LINES = f"""
SELECT * EXCLUDE (line_id) FROM ({VALID_REVIEW_LINES})
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY line_id DESC) = 1"""

MERGED_REVIEWS = f"""
WITH delivered AS ({LATEST_REVIEW_LINES})
SELECT *, 'kept' AS action FROM reviews ANTI JOIN delivered USING (_id)
UNION ALL BY NAME
SELECT *, CASE WHEN _id IN (SELECT _id FROM reviews) THEN 'replaced' ELSE 'inserted' END AS action FROM delivered"""
