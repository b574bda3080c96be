SELECT review_id, review_day, week_start, week_end, month_end FROM dated_reviews
