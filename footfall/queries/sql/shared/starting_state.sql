SELECT * FROM saved_user_state WHERE false
