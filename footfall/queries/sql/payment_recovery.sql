-- uses: steps
SELECT failed.seq, failed.user_id, failed.ts,
       (bought.ts <= failed.ts + INTERVAL 30 MINUTE) IS TRUE AS recovered,
       if(recovered, bought.seq, NULL) AS purchase_seq,
       if(recovered, epoch(bought.ts - failed.ts), NULL) AS wait_seconds
FROM (FROM steps WHERE event_type = 'PAYMENT_FAILED') failed
ASOF LEFT JOIN (FROM steps WHERE event_type = 'PURCHASE') bought
  ON bought.user_id = failed.user_id AND failed.step < bought.step
