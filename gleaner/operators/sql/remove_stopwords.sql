SELECT response_id, recipient_id, payment, question, array_to_string(list_filter(regexp_extract_all(response, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: NOT list_contains(sw, t)), ' ') AS cleaned FROM survey_responses, (SELECT list(word) AS sw FROM stop_words) stopset
