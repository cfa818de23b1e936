-- uses: session_steps
SELECT bought.seq, bought.user_id, bought.ts, bought.product, added.seq AS add_seq,
       epoch(bought.ts - added.ts) AS wait_seconds,
       bought.session_no = added.session_no AS same_session
FROM (FROM session_steps WHERE event_type = 'PURCHASE') bought
ASOF LEFT JOIN (FROM session_steps WHERE event_type = 'ADD_CART') added
  ON added.user_id = bought.user_id AND added.product = bought.product AND bought.step > added.step
