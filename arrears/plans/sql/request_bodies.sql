-- Every request with the list of its records, null if it is malformed.
SELECT request_id, received_at,
    CASE WHEN len([item FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0 THEN items END AS records
FROM (
    SELECT *, CASE json_type(body) WHEN 'OBJECT' THEN [body] WHEN 'ARRAY' THEN json_extract(body, '$[*]') END AS items
    FROM (SELECT request_id, received_at, try_cast(payload AS JSON) AS body FROM scoring_requests)
)
