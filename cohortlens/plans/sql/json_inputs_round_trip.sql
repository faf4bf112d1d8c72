-- Files and back change no visit history.
SELECT uid, gender_age, visits FROM user_visits
