SELECT pos, discourse_id, NULL::DOUBLE AS ineffective, NULL::DOUBLE AS adequate, NULL::DOUBLE AS effective
FROM discourses
