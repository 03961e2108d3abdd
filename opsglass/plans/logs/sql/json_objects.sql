-- Every payload, with its body as `doc` if that is a JSON object.
SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
FROM json_payloads
