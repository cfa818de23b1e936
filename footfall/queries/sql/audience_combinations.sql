-- uses: detections
SELECT audiences, len(earned)::INT AS label_count, count(*) AS sessions,
       count(DISTINCT user_id) AS users,
       count(*) / (SELECT count(*) FROM detections) AS detection_share
FROM detections GROUP BY audiences, earned
