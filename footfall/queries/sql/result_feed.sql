-- uses: window_records, detections
SELECT kind, '{"tipo":"' || kind || '","data":' || payload || '}' AS envelope
FROM (
  SELECT 'metrica' AS kind, payload FROM window_records
  UNION ALL SELECT 'audiencia', payload FROM detections)
