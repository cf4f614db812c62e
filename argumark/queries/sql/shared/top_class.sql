CASE WHEN round(ineffective, 9) >= greatest(round(adequate, 9), round(effective, 9)) THEN 'Ineffective'
     WHEN round(adequate, 9) >= round(effective, 9) THEN 'Adequate'
     WHEN effective IS NOT NULL THEN 'Effective' END
