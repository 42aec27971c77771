SELECT listing_id, reject_reason,
       if(reject_reason IS NULL, coalesce(review_count, 0), NULL) AS review_count,
       if(reject_reason IS NULL, stored_score, NULL) AS review_score
FROM ({{checked_listings}})
