-- Tokens split at a separator chosen by language.
WITH docs AS (SELECT DISTINCT id, lang, "desc" FROM corpus)
SELECT id, lang,
       coalesce(list_filter(CASE WHEN lang = 'ru' THEN string_split_regex(lower("desc"), '[^а-яё]+')
                                 ELSE string_split_regex(lower("desc"), '[^a-zA-Z0-9_]+') END,
                            lambda x: x <> ''), []) AS tokens
FROM docs
