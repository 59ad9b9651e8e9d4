SELECT capture_id, frame_no, payload FROM $frames WHERE frame_type = 'message' AND json_valid(payload)
