-- uses: starting_state = clean_saved_state, user_state
SELECT *, if(user_id IN (SELECT user_id FROM starting_state), 'updated', 'inserted') AS merge_action
FROM user_state
UNION ALL BY NAME
SELECT *, 'kept' AS merge_action FROM starting_state ANTI JOIN user_state USING (user_id)
