-- Each message once, as its earliest delivery.
SELECT msg_id, doc_id, host, timezone('UTC', event_ts) AS event_ts, timezone('UTC', arrival_ts) AS arrival_ts, text
FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY arrival_ts) AS r FROM incoming_docs)
WHERE r = 1
