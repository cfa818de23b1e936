-- uses: arrived = labelled_as_arrived, labelled_sessions
SELECT end_seq AS seq, happened.user_id, happened.end_ts AS ts,
       happened.audiences AS by_event_time, arrived.audiences AS by_arrival
FROM labelled_sessions happened JOIN arrived USING (end_seq)
WHERE happened.audiences <> arrived.audiences
