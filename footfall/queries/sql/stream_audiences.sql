-- uses: usable_events = timely_events, classify_audiences
SELECT * FROM classify_audiences
