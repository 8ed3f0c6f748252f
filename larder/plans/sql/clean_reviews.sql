-- Latest version per review.
SELECT * FROM reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, landing_run DESC) = 1
