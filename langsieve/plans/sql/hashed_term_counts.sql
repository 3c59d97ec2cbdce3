-- Token counts per document and hash bucket.
-- Buckets are MurmurHash3 x86 32-bit (seed 42) over the token's UTF-8 bytes, modulo 262,144,
-- written out in SQL: little-endian 4-byte blocks folded with list_reduce, then tail, length and finaliser.
WITH docs AS (SELECT DISTINCT doc_id, text FROM corpus_docs WHERE doc_id IS NOT NULL),
low AS (SELECT doc_id, lower(replace(coalesce(text, ''), 'İ', 'i' || chr(775))) AS low FROM docs),
words AS (
    SELECT doc_id,
           CASE WHEN low <> '' AND regexp_replace(low, '[ \t\n\v\f\r]+$', '') = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(regexp_replace(low, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]') END AS words
    FROM low
),
occurrences AS (SELECT doc_id, unnest(words) AS token FROM words),
tok AS (SELECT DISTINCT token FROM occurrences),
bytes_ AS (
    SELECT token, octet_length(encode(token)) AS len,
           list_transform(range(0, octet_length(encode(token))), lambda i: ('0x' || substr(hex(encode(token)), 2 * i + 1, 2))::UBIGINT) AS b
    FROM tok
),
h0 AS (SELECT token, len, b, list_reduce(list_prepend(42::UBIGINT, list_transform(range(0, len // 4), lambda j: (b[4*j+1] | (b[4*j+2] << 8) | (b[4*j+3] << 16) | (b[4*j+4] << 24)))), lambda h, k: (((((((xor(h, ((((((((k) * 3432918353::UBIGINT % 4294967296)) << 15) | ((((k) * 3432918353::UBIGINT % 4294967296)) >> 17)) & 4294967295::UBIGINT)) * 461845907::UBIGINT % 4294967296))) << 13) | ((xor(h, ((((((((k) * 3432918353::UBIGINT % 4294967296)) << 15) | ((((k) * 3432918353::UBIGINT % 4294967296)) >> 17)) & 4294967295::UBIGINT)) * 461845907::UBIGINT % 4294967296))) >> 19)) & 4294967295::UBIGINT)) * 5 + 3864292196::UBIGINT) % 4294967296)) AS h0 FROM bytes_),
h1 AS (SELECT token, xor(CASE WHEN len % 4 > 0 THEN xor(h0, (((((((((CASE WHEN len % 4 >= 1 THEN b[(len // 4) * 4 + 1] ELSE 0::UBIGINT END | CASE WHEN len % 4 >= 2 THEN b[(len // 4) * 4 + 2] << 8 ELSE 0::UBIGINT END | CASE WHEN len % 4 >= 3 THEN b[(len // 4) * 4 + 3] << 16 ELSE 0::UBIGINT END)) * 3432918353::UBIGINT % 4294967296)) << 15) | (((((CASE WHEN len % 4 >= 1 THEN b[(len // 4) * 4 + 1] ELSE 0::UBIGINT END | CASE WHEN len % 4 >= 2 THEN b[(len // 4) * 4 + 2] << 8 ELSE 0::UBIGINT END | CASE WHEN len % 4 >= 3 THEN b[(len // 4) * 4 + 3] << 16 ELSE 0::UBIGINT END)) * 3432918353::UBIGINT % 4294967296)) >> 17)) & 4294967295::UBIGINT)) * 461845907::UBIGINT % 4294967296)) ELSE h0 END, len::UBIGINT) AS h1 FROM h0),
buckets AS (SELECT token, ((xor(((xor(((xor(h1, (h1) >> 16)) * 2246822507::UBIGINT % 4294967296), (((xor(h1, (h1) >> 16)) * 2246822507::UBIGINT % 4294967296)) >> 13)) * 3266489909::UBIGINT % 4294967296), (((xor(((xor(h1, (h1) >> 16)) * 2246822507::UBIGINT % 4294967296), (((xor(h1, (h1) >> 16)) * 2246822507::UBIGINT % 4294967296)) >> 13)) * 3266489909::UBIGINT % 4294967296)) >> 16)) % 262144)::INTEGER AS bucket FROM h1),
counts AS (SELECT o.doc_id, b.bucket, count(*)::DOUBLE AS tf FROM occurrences o JOIN buckets b USING (token) GROUP BY o.doc_id, b.bucket)
SELECT doc_id, bucket, tf FROM counts
