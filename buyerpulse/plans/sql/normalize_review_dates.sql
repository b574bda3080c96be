SELECT review_id, coalesce(strftime(found_day, '%d-%m-%Y'), trim(review_date, {white_space}), '') AS export_date
FROM dated_reviews
