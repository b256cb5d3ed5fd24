-- uses: decoded_messages
SELECT * FROM decoded_messages WHERE is_valid
