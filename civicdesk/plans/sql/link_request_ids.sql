WITH RECURSIVE identifiers AS (
    SELECT _id, unnest([_id, event.id, request_id, ref, id]) AS identifier FROM request_docs
), links AS MATERIALIZED (
    SELECT DISTINCT a._id AS source, b._id AS target
    FROM identifiers a JOIN identifiers b USING (identifier)
    WHERE trim(identifier, ' ') != ''
), reached AS (
    SELECT _id, _id AS origin FROM request_docs
    UNION
    SELECT target, origin FROM reached JOIN links ON source = _id WHERE origin < target
)
SELECT _id, min(origin) AS case_id, count(*) OVER (PARTITION BY min(origin)) AS case_size FROM reached GROUP BY _id
