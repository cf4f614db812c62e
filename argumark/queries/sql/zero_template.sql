SELECT pos, discourse_id, 0::BIGINT AS ineffective, 0::BIGINT AS adequate, 0::BIGINT AS effective FROM discourses
