-- uses: usable_events
SELECT seq, user_id, ts, product FROM usable_events added
WHERE event_type = 'ADD_CART' AND NOT EXISTS (
  FROM usable_events bought
  WHERE bought.event_type = 'PURCHASE' AND bought.user_id = added.user_id
    AND bought.ts BETWEEN added.ts AND added.ts + INTERVAL 30 MINUTE)
