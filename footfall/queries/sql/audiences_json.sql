-- uses: detections
SELECT end_seq AS seq, payload FROM detections
