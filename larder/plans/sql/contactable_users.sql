-- Users with an e-mail or a phone.
SELECT id AS user_id, email, phone FROM app_user WHERE email IS NOT NULL OR phone IS NOT NULL
