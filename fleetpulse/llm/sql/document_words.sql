-- Each document's words with A-Z in lower case, and the CRC-32 of its id as text, worked out bit by bit.
SELECT doc_id,
       regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
       ) AS words,
       xor(4294967295, list_reduce(
           [4294967295] || flatten([[ascii(digit) >> n & 1 FOR n IN range(8)] FOR digit IN split(doc_id::TEXT, '')]),
           lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384)
       )) AS crc32_text
FROM documents
