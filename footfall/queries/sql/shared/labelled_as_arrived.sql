-- uses: steps = events_as_arrived, labelled_sessions
SELECT * FROM labelled_sessions
