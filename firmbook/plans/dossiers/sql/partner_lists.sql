SELECT cnpj_basico, count(*) AS qtd_socios, list(COLUMNS('^socios_') ORDER BY step)
FROM (
    SELECT
        cnpj_basico,
        struct_pack(identificador_socio, nome_socio, cnpj_cpf_socio) AS socios_identificacao,
        {codigo: faixa_etaria, descricao: age_desc} AS socios_faixa_etaria,
        printed_entry AS socios_data_entrada_sociedade,
        {codigo: qualificacao_socio, descricao: role_desc} AS socios_qualificacao_socio,
        {codigo: pais, descricao: pais_desc} AS socios_pais,
        struct_pack(representante_legal, nome_representante) AS socios_representante_legal,
        {codigo: qualificacao_representante, descricao: proxy_role_desc}
            AS socios_qualificacao_representante,
        row_number() OVER (ORDER BY
            identificador_socio NULLS FIRST, nome_socio NULLS FIRST, cnpj_cpf_socio NULLS FIRST,
            faixa_etaria NULLS FIRST, printed_entry NULLS FIRST, qualificacao_socio NULLS FIRST,
            pais NULLS FIRST, representante_legal NULLS FIRST, nome_representante NULLS FIRST,
            qualificacao_representante NULLS FIRST
        ) AS step
    FROM described_partners
)
GROUP BY cnpj_basico
