-- Strictly cleaned text: only word characters, Russian letters and whitespace kept.
WITH docs AS (SELECT DISTINCT id, lang, "desc" FROM corpus), stripped AS (
    SELECT id, lang,
           lower(trim(regexp_replace(regexp_replace("desc", '[^a-zA-Z0-9_а-яА-ЯёЁ \t\n\r\f\v]', '', 'g'),
                                     '[ \t\n\r\f\v]+', ' ', 'g'))) AS text
    FROM docs WHERE "desc" IS NOT NULL
)
SELECT id, lang, text, length(text)::INTEGER AS n_chars FROM stripped WHERE text <> ''
