-- The merged reviews with the text that topic models read.
SELECT * EXCLUDE (stop_list), CASE WHEN cleaned_text IS NOT NULL THEN coalesce(array_to_string(
    [token FOR token IN regexp_extract_all(cleaned_text, '[a-z]{3,}') IF NOT list_contains(stop_list, token)], ' '
), '') END AS lda_text
FROM (
    SELECT *, (SELECT coalesce(list(word), []) FROM stop_words WHERE list_name = 'topic') AS stop_list
    FROM merge_marketplaces
)
