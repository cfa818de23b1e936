-- uses: detections
SELECT end_seq AS seq, line FROM detections
