SELECT call_id, unfenced FROM answers
