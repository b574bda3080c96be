-- The merged reviews with their normalised product name.
SELECT *, trim(regexp_replace(regexp_replace(lower(product), '[^a-z ]', '', 'g'), ' +', ' ', 'g')) AS cleaned_product
FROM merge_marketplaces
