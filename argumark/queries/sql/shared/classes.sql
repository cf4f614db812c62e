['Ineffective', 'Adequate', 'Effective']
